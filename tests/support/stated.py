"""Reference SQL for each job, loaded from the ``<JOB>_SQL`` constant in the sibling ``<module>_sql`` module."""

import importlib
import importlib.util

from gatetally.cli import PLAN_MODULES

_SQL_MODULES = [
    name
    for module in PLAN_MODULES
    if importlib.util.find_spec(name := f"{module.__name__}_sql")
]

REFERENCE_SQL = {
    constant.removesuffix("_SQL").lower(): sql
    for module in map(importlib.import_module, _SQL_MODULES)
    for constant, sql in vars(module).items()
    if constant.endswith("_SQL")
}

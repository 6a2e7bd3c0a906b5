"""Writers for result tables, the published CSV report and formatted XLSX workbooks."""

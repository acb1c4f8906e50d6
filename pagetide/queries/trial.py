"""Temporary warehouses for running a job against a copy of the stored tables."""

from pagetide.sources.dataset import Dataset
from pagetide.sources.warehouse import (
    AVG_MART,
    COUNT_MART,
    FACT,
    PAGES,
    PROJECTS,
    SLICE_RUNS,
    Warehouse,
)

INPUT_TABLE_SPECS = {
    "dim_project": PROJECTS,
    "dim_page": PAGES,
    "fact_views": FACT,
    "slice_runs": SLICE_RUNS,
    "count_mart": COUNT_MART,
    "avg_mart": AVG_MART,
}
DIMENSION_TABLES = ("dim_project", "dim_page")
STAR_TABLES = (*DIMENSION_TABLES, "fact_views")


def create_temp_warehouse(dataset: Dataset, *table_names: str) -> Warehouse:
    """Create a temporary warehouse with exact copies of the given input tables, including any invalid rows."""
    warehouse = Warehouse.temporary(dataset.spark)
    for name in table_names:
        warehouse.table(INPUT_TABLE_SPECS[name]).append(dataset.table(name))
    return warehouse

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_corpus(small_corpus_dir):
    """Yield a DuckDB connection with the small corpus tables registered as views."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{small_corpus_dir}/{table_name}.parquet'"
            )
        yield connection

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.corpus import SPARK_CONF, configure_session
from tests.llm.texts import EDGE_CASE_TEXTS


@pytest.fixture(scope="package", autouse=True)
def text_settings(spark):
    configure_session(spark)
    yield
    for key in SPARK_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a function that builds a three-partition DataFrame from tuples and a DDL schema."""

    def create_df(rows, schema="doc_id BIGINT, text STRING"):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        )
        return spark.createDataFrame(table).repartition(3)

    return create_df


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Return a copy of the sample corpus with edge-case, duplicate and all-null documents appended."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("pages", "benchmark", "labels"):
        pq.write_table(
            pq.read_table(sample_dir / f"{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    docs = pq.read_table(sample_dir / "documents.parquet")
    edge_case_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10_000)
    ]
    extra_docs = pa.Table.from_pylist(
        [*edge_case_rows, *docs.slice(0, 1).to_pylist(), {}], docs.schema
    )
    pq.write_table(
        pa.concat_tables([docs, extra_docs]), output_dir / "documents.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return a function that reads a table in ``corpus_dir`` by name as a list of dicts."""
    return lambda name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()

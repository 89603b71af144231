import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import get_sample_tables_dir


@pytest.fixture(scope="session")
def corpus_tables(tmp_path_factory) -> str:
    """Copy the smallest sample corpus, adding edge-case texts as documents with a null language."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{get_sample_tables_dir('sf0.001')}/{name}.parquet")
        if name == "documents":
            edge_case_rows = [
                {"doc_id": -1 - index, "text": text}
                for index, text in enumerate(EDGE_CASE_TEXTS)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)

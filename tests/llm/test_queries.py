"""Every corpus job runs over a whole folder of tables and returns complete rows."""

import hashlib

import pytest

from crashcast.llm import personal_data, queries
from tests.conftest import tables_dir

D = tables_dir("sf0.001")


def test_personal_data_digests(spark):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{D}/documents.parquet").collect()}
    got = queries.personal_data_spans(spark, D).collect()
    assert len(got) == len(texts)
    for r in got:
        base = personal_data.pattern_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for _, k, _ in base) for n in range(4)]
        joined = ",".join(f"{personal_data.KINDS[k]}:{s}:{e}" for s, k, e in base)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))


@pytest.mark.parametrize("name, table", [("document_languages", "documents"), ("token_digests", "documents"), ("document_quality", "documents"),
                                         ("near_duplicate_groups", "documents"), ("archived_pages", "pages")])
def test_one_row_for_each_input_row(spark, name, table):
    key = "page_id" if table == "pages" else "doc_id"
    rows = getattr(queries, name)(spark, D).collect()
    assert sorted(r[key] for r in rows) == sorted(r[0] for r in spark.read.parquet(f"{D}/{table}.parquet").select(key).collect())

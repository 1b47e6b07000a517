"""Tests for the predefined queries and pipeline, using sample data and brute-force references."""

import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starsift.llm import plans
from starsift.llm.packing import DEFAULT_COSTS
from starsift.llm.tables import materialise
from tests.llm.corpus import (
    edited,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_chat import brute_force_views, joined_views
from tests.llm.test_embedding_duplicates import brute_force_links
from tests.llm.test_near_duplicates import brute_force_classes
from tests.llm.test_packing import assert_well_packed
from tests.llm.test_quality import brute_force_counts
from tests.llm.test_repeats import brute_force_repeats
from tests.llm.test_sanitisation import REFERENCE_PATTERNS, brute_force_identifiers
from tests.support import make_arrow_table, assert_same_rows, make_df, sample_dir

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def _sample_rows(table: str) -> list[tuple]:
    rows = pq.read_table(f"{sample_dir('sf0.001')}/{table}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture(scope="module")
def texts():
    return {doc_id: text for doc_id, text, *_ in _sample_rows("documents")}


@pytest.fixture
def run(spark, texts):
    def collect_and_check_doc_ids(plan):
        rows = plan(spark, sample_dir("sf0.001")).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return rows

    return collect_and_check_doc_ids


def test_token_round_trip(run, texts):
    encoded = dict(
        zip(texts, plans.load_tokenizer().encode(pa.array(texts.values())), strict=True)
    )
    for row in run(plans.token_round_trip):
        ids = encoded[row.doc_id].as_py()
        assert row[1:] == (
            len(ids),
            _sha256(" ".join(map(str, ids))),
            _sha256(texts[row.doc_id]),
        )


def test_balanced_shards(run, texts):
    rows = run(plans.balanced_shards)
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in rows)
    sizes = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard in range(40) for slot in range(sizes[shard])
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots and len(
        sizes
    ) == 40


def test_chat_perspectives(spark):
    views = joined_views(plans.chat_perspectives(spark, sample_dir("sf0.001")))
    assert views == brute_force_views(_sample_rows("conversations"))


def test_near_duplicate_documents(run, texts):
    assert_same_rows(
        run(plans.near_duplicate_documents), brute_force_classes(texts.items(), 3, 85)
    )


def test_repeated_passages(run, texts):
    reference = zip(
        texts.items(), brute_force_repeats(texts.values(), 400), strict=True
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            _sha256(deduped),
        )
        for (doc_id, text), (spans, deduped) in reference
    ]
    assert_same_rows(run(plans.repeated_passages), expected)


def test_personal_data(run, texts):
    for row in run(plans.personal_data):
        spans = brute_force_identifiers(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[1:6] == (*counts, _sha256(serialized)) and row.spans.startswith(
            serialized
        )


def test_near_duplicate_embeddings(spark):
    result = plans.near_duplicate_embeddings(spark, sample_dir("sf0.001"))
    assert_same_rows(result.collect(), brute_force_links(_sample_rows("embeddings")))


def test_packed_sequences(spark, texts):
    placements = plans.packed_sequences(spark, sample_dir("sf0.001")).collect()
    n_tokens = len(plans.load_tokenizer().encode(pa.array(texts.values())).flatten())
    assert sum(row.n_tokens for row in placements) == n_tokens + len(texts)
    assert assert_well_packed(placements, DEFAULT_COSTS) > 0.95


def test_document_licenses(run, texts):
    markers = {"Apache": "Apache", "MIT": "MIT Lic", "GPL": "GNU", "CC-BY-NC": "BY-NC"}
    markers["proprietary"] = "rights reserved"
    for row in run(plans.document_licenses):
        assert set(row.licenses) == {
            name for name, marker in markers.items() if marker in texts[row.doc_id]
        }


def test_quality_verdicts(run, texts):
    for row in run(plans.quality_verdicts):
        assert brute_force_counts(texts[row.doc_id]).items() <= row.asDict().items()
        assert row.kept == (not row.base_failed and not row.broken_rules)


def _write_corpus(corpus_dir, rows) -> str:
    pq.write_table(make_arrow_table(DOCUMENTS, rows), corpus_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", []),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The email address is synthetic.
    clean = generate_text(1, 200)
    passage = generate_text(2, 51)
    texts = [clean, edited(clean, 1, 0), clean, None, "", "spam spam spam " * 9]
    texts += [
        f"Before:{passage}!",
        f"Ahead;{passage}?{generate_text(3, 60)}",
        passage + generate_text(4, 99),
    ]
    texts += [
        f"{generate_text(5, 20)} jo@example.org",
        generate_text(4, 99),
        generate_text(6, 20_000),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (None, generate_text(7, 30), "en", "web", 0)]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS, rows))
    corpus_dir = _write_corpus(tmp_path, [])
    expected_dtypes = docs.dtypes
    counts = []
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs = materialise(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == expected_dtypes
        counts.append(docs.count())
    assert counts == [11, 8, 6, 6]
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert [rows_by_id[n].text for n in (0, 6, 9)] == [
        clean,
        "Before:!",
        f"{generate_text(5, 20)} [EMAIL]",
    ]
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    assert keeps_clashing_columns(rows_by_id.values())
    assert {
        row.doc_id for row in packing_stage(spark, docs, corpus_dir).collect()
    } == set(rows_by_id)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write_corpus(tmp_path, [])).collect() == []

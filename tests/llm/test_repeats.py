"""Full and incremental suffix indexes find the same repeats as a brute-force sliding window."""

import random
import re
from collections import Counter

import pytest

from starsift.llm.repeats import find_repeats, index_texts, mark_repeats, remove_repeats
from starsift.llm.suffix_index import SuffixIndex
from starsift.session import using_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def brute_force_repeats(texts, min_length):
    """Yield the repeated spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [hash(raw[i : i + min_length]) for i in range(len(raw) - min_length + 1)]
        for raw in encoded
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    for raw, hashes in zip(encoded, hashes_by_text, strict=True):
        mask = bytearray(len(raw))
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                mask[start : start + min_length] = b"\x01" * min_length
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(raw, mask, strict=True) if not is_repeat
        )
        yield [match.span() for match in re.finditer(b"\x01+", mask)], kept_bytes


def _assert_matches_brute_force(marked_df, n_rows, min_length):
    rows = marked_df.collect()
    assert len(rows) == n_rows
    expected_results = brute_force_repeats([row.text for row in rows], min_length)
    for row, expected in zip(rows, expected_results, strict=True):
        assert (
            list(map(tuple, row.repeated_spans)),
            row.kept_bytes,
        ) == expected, row.doc_id
    return rows


@pytest.fixture
def tiny_batches(spark):
    """Shrink Arrow batches so runs of equal cores span them, as frequent passages do at scale."""
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        yield


def test_long_repeats_match_brute_force(spark, tiny_batches):
    passage = generate_text(30, 120)
    digits = "".join(random.Random(0).choices("0123456789", k=1200))
    texts = [
        *(
            f"{generate_text(100 + n, n)} {passage[n : 600 + 2 * n]} {generate_text(300 + n, 9)}"
            for n in range(90)
        ),
        *(edited(generate_text(31, 400), 3, seed) for seed in range(5)),
        *(f"{delimiter}{digits[:400]}{delimiter}" for delimiter in "ab"),
        *(f"{delimiter}{digits[400:799]}{delimiter}" for delimiter in "ab"),
        *(digits[800:1000], digits[1000:], digits[800:]),
        f"{generate_text(32, 80)} | {generate_text(33, 9)} | {generate_text(32, 80)}",
        *("z" * 400, "y" * 401, "q" * 200_000, "start " + "tick tock " * 500 + "end"),
        *("é" * 900 + "x" + "é" * 190, "tick tock " * 40, ("ab" * 150 + "c") * 30),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    marked_df = find_repeats(with_clashing_columns(documents(spark, rows)))
    assert keeps_clashing_columns(
        _assert_matches_brute_force(marked_df, len(rows), 400)
    )


def test_incremental_index_compacts_levels_and_can_be_reopened(
    spark, tmp_path, tiny_batches
):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abc", [6, 3, 1], k=150)) for _ in range(100)]
    rows, level_counts = list(enumerate(texts)), []
    for start in range(0, 100, 20):
        index = SuffixIndex(spark, str(tmp_path), min_length=20, n_buckets=3)
        index_texts(index, documents(spark, rows[start : start + 20]))
        level_counts.append(len(index.level_sizes))
    assert max(level_counts) <= 3 and level_counts[-1] == 2 and index.superseded()
    marked_rows = _assert_matches_brute_force(
        mark_repeats(index, documents(spark, rows)), len(rows), 20
    )
    assert 0 < sum(len(row.kept_bytes) for row in marked_rows) < 100 * 150
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    with pytest.raises(ValueError, match="20 bytes"):
        SuffixIndex(spark, str(tmp_path), min_length=30)


def test_remove_repeats_respects_utf8_character_boundaries(spark, as_if_huge):
    # The two accented letters share their first UTF-8 byte.
    shared = generate_text(40, 10)
    rows = [
        (1, f"a{shared}é!"),
        (2, f"b{shared}è?"),
        (3, None),
        (4, "short"),
        (5, shared),
    ]
    deduped_rows = remove_repeats(
        with_clashing_columns(documents(spark, rows)), 30, 1
    ).collect()
    assert [row.text for row in sorted(deduped_rows)] == ["a!", "b?", None, "short", ""]
    assert keeps_clashing_columns(deduped_rows)


def test_empty_input_has_no_repeats(spark):
    assert find_repeats(documents(spark, []), n_batches=2).collect() == []

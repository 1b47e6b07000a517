"""Tests that sketch estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from starsift.plans import sketches
from tests.event_log import logged
from tests.odd_data import write_dataset


@pytest.fixture(scope="module")
def reviews():
    """Generate reviews whose word and author cardinalities far exceed the sketch capacity."""
    rng = random.Random(10)

    def random_word():
        return f"w{int(rng.paretovariate(0.7)) if rng.random() < 0.6 else rng.randrange(10**6)}"

    return [
        (
            f"r{i}",
            rng.choice(["nc", "wi", "closed", None]),
            rng.choice([None, "regular", *[f"u{rng.randrange(30_000)}"] * 8]),
            (
                " ".join(["the", *(random_word() for _ in range(rng.randrange(20)))])
                if i % 50
                else None
            ),
            rng.choice([1, 5, 5, 0, None]),
            date(rng.choice([2014, 2015, 2017]), 1, 1) if i % 70 else None,
        )
        for i in range(40_000)
    ] + [("mute", "nc", "regular", None, 3, date(2010, 1, 1))]


@pytest.fixture(scope="module")
def data_dir(spark, reviews, tmp_path_factory):
    businesses = [
        (
            business_id,
            None,
            None,
            state,
            None,
            None,
            None,
            None,
            None,
            is_open,
            "Restaurants",
            None,
        )
        for business_id, state, is_open in [
            ("nc", "NC", 1),
            ("wi", "WI", 1),
            ("closed", "NC", 0),
        ]
    ]
    with_duplicates = reviews + reviews[:9000]
    tables = {
        "reviews": with_duplicates,
        "businesses": businesses,
        "stop_words": [("The",)],
    }
    return write_dataset(tmp_path_factory.mktemp("sketches"), tables)


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_frequent_words(spark, reviews, data_dir):
    counts = defaultdict(Counter)
    for _, _, _, text, stars, _ in reviews:
        if stars and text:
            counts[stars].update(text.split()[1:])
    rows = sketches.approx_frequent_words(spark, data_dir).collect()
    for stars, word, estimate, total in rows:
        assert total == counts[stars].total()
        assert counts[stars][word] >= total / 400
        assert abs(estimate - counts[stars][word]) <= total / 1000
    for stars, word_counts in counts.items():
        threshold = word_counts.total() / 200
        heavy_hitters = {word for word, n in word_counts.items() if n >= threshold}
        assert heavy_hitters
        assert heavy_hitters <= {row.word for row in rows if row.stars == stars}


def test_length_quantiles(spark, reviews, data_dir):
    rows = sketches.approx_length_quantiles(spark, data_dir).collect()
    assert sorted(row.stars for row in rows) == [1, 5]
    for stars, n, *estimates in rows:
        lengths = sorted(
            len(row[3]) for row in reviews if row[4] == stars and row[3] is not None
        )
        assert n == len(lengths)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(lengths, estimate) + 1
            max_rank = bisect_right(lengths, estimate)
            assert min_rank <= max_rank
            assert min_rank - 0.002 * n - 1 <= quantile * n <= max_rank + 0.002 * n + 1


def test_distinct_reviewers(spark, reviews, data_dir):
    authors = defaultdict(list)
    for _, business, user, _, _, day in reviews:
        if business in ("nc", "wi") and user and day:
            authors[business.upper(), day.year].append(user)
    seen_users, expected = defaultdict(set), []
    for (state, year), users in sorted(authors.items()):
        seen_users[state].update(users)
        expected.append(
            (
                state,
                year,
                len(users),
                approx_count(len(set(users))),
                approx_count(len(seen_users[state])),
            )
        )
    assert (
        sorted(sketches.approx_distinct_reviewers(spark, data_dir).collect())
        == expected
    )


def test_vocabulary_growth(spark, reviews, data_dir):
    tokens_by_year = defaultdict(list)
    for _, _, _, text, _, day in reviews:
        if day:
            tokens_by_year[day.year] += (text or "").split()
    rows = sorted(sketches.approx_vocabulary_growth(spark, data_dir).collect())
    seen_tokens = set()
    assert [row.year for row in rows] == sorted(tokens_by_year)
    for year, n_tokens, vocab_size, per_bucket in rows:
        seen_tokens.update(tokens_by_year[year])
        assert (n_tokens, vocab_size) == (
            len(tokens_by_year[year]),
            approx_count(len(seen_tokens)),
        )
        assert per_bucket == vocab_size / 65_536


def test_vocabulary_growth_does_not_shuffle_text(spark, tmp_path):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=2000)) for _ in range(100)]
    reviews = [
        (f"r{n}", None, None, text, None, date(2015, 1, 1))
        for n, text in enumerate(texts)
    ]
    data_dir = write_dataset(tmp_path, {"reviews": reviews * 2})
    with logged(spark) as run:
        (row,) = sketches.approx_vocabulary_growth(spark, data_dir).collect()
    assert (row.n_tokens, row.vocabulary) == (200_000, approx_count(500))
    assert run.bytes_shuffled() < sum(map(len, texts)) / 20

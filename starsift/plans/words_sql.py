"""DuckDB SQL equivalents of the plans in :mod:`starsift.plans.words`."""

from starsift.plans import dataset_sql as data


def _word_cloud_query(terms: str) -> str:
    return f"""
SELECT business_id, term, count(*) AS n,
       row_number() OVER (PARTITION BY business_id ORDER BY count(*) DESC, term)::INT AS rank,
       count(*) / max(count(*)) OVER (PARTITION BY business_id) AS weight
FROM {terms} GROUP BY business_id, term QUALIFY rank <= 100
"""


_TOP_BUSINESS_REVIEWS = f"""(
    SELECT * FROM {data.REVIEWS} WHERE business_id = (
        SELECT business_id FROM {data.REVIEWS} WHERE business_id IS NOT NULL
        GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 1)
)"""

BUSINESS_WORD_CLOUD = _word_cloud_query(
    data.terms(_TOP_BUSINESS_REVIEWS, data.CASED_WORDS)
)

ALL_WORD_PROFILES = _word_cloud_query(data.terms(data.REVIEWS))

TERM_COUNTS = f"""
SELECT business_id, term, count(*) AS n FROM {data.terms(data.REVIEWS, data.SPACED_WORDS)}
GROUP BY ALL
"""

CONCAT_BUSINESS_REVIEWS = f"""
SELECT business_id, ((place - 1) // 200)::INT AS piece, count(*) AS n_reviews,
       string_agg(text, ', ' ORDER BY review_id) AS document
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY review_id) AS place
      FROM {data.REVIEWS} WHERE business_id IS NOT NULL AND text IS NOT NULL)
GROUP BY ALL
"""

LEMMATIZE_REVIEWS = f"""
WITH split AS (SELECT review_id, {data.CASED_WORDS} AS words FROM {data.REVIEWS}),
placed AS (
    SELECT review_id, place, coalesce(lemma, word) AS term,
           lower(coalesce(lemma, word)) IN {data.STOP_WORDS} AS is_stop
    FROM (SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM split)
    LEFT JOIN {data.DICTIONARY} ON form = word
), lists AS (
    SELECT review_id, list(term ORDER BY place) AS lemmas,
           list(term ORDER BY place) FILTER (NOT is_stop) AS terms
    FROM placed GROUP BY review_id
)
SELECT review_id, words, coalesce(lemmas, []) AS lemmas, coalesce(terms, []) AS terms
FROM split LEFT JOIN lists USING (review_id)
"""

BUSINESS_TERM_RATINGS = f"""
SELECT business_id, term, count(*) AS n_reviews, avg(stars) AS avg_stars, business_avg_stars
FROM (SELECT DISTINCT * FROM {data.terms(data.RATED_REVIEWS)})
JOIN (SELECT business_id, avg(stars) AS business_avg_stars FROM {data.RATED_REVIEWS} GROUP BY ALL)
    USING (business_id)
GROUP BY ALL HAVING count(*) >= 5
"""

DISTINCTIVE_BUSINESS_TERMS = f"""
WITH counts AS {data.TERM_COUNTS},
scored AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS n_businesses,
           n * ln(((SELECT count(DISTINCT business_id) FROM counts) + 1) / (n_businesses + 1))
               AS score
    FROM counts
)
SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY round(score, 6) DESC, term)::INT
              AS rank
FROM scored QUALIFY rank <= 10
"""

LEMMA_GAPS = f"""
SELECT word, count(*) AS n, count(DISTINCT review_id) AS n_reviews,
       row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank
FROM (SELECT review_id, unnest({data.WORDS}) AS word FROM {data.REVIEWS})
WHERE regexp_full_match(word, '[a-z]+') AND word NOT IN {data.STOP_WORDS}
    AND word NOT IN (SELECT unnest([lemma, form]) FROM {data.LEMMA_FORMS})
GROUP BY word QUALIFY rank <= 1000
"""

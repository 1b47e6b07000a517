"""DuckDB SQL equivalents of the plans in :mod:`starsift.plans.features`."""

from starsift.plans import dataset_sql as data

JOIN_REVIEW_LABELS = f"SELECT * FROM {data.LABELLED_PAIRS}"

TRAINING_EXAMPLES = f"SELECT * FROM {data.EXAMPLES}"

SPLIT_TRAIN_TEST = f"""
SELECT user_id, label, ('0x' || left(md5('100:' || user_id), 8))::BIGINT / 2 ** 32 < 0.1 AS is_test
FROM {data.EXAMPLES}
"""

OVERSAMPLE_DECEPTIVE = f"""
SELECT user_id, unnest(if(label = 0, [0, 1, 2, 3], [0])) AS copy_no, label, review
FROM {data.EXAMPLES}
"""

CLEAN_AND_TOKENIZE_REVIEWS = f"""
SELECT review_id, {data.cleaned("text")} AS cleaned, {data.tokens("text")} AS tokens,
       {data.tokens(data.SPACED_TEXT)} AS spaced_tokens
FROM {data.REVIEWS}
"""

_REVIEW_TOKENS = (
    f"(SELECT review_id, unnest({data.tokens('text')}) AS token FROM {data.REVIEWS})"
)

TOKEN_IDF = f"""
SELECT token, doc_freq,
       if(doc_freq >= 5, ln(((SELECT count(*) FROM {data.REVIEWS}) + 1) / (doc_freq + 1)), 0) AS idf
FROM (SELECT token, count(DISTINCT review_id) AS doc_freq FROM {_REVIEW_TOKENS} GROUP BY token)
"""

_VOCABULARY = f"""(
    SELECT token, count(DISTINCT line_id) AS doc_freq
    FROM (SELECT line_id, unnest({data.tokens("review")}) AS token FROM {data.TEXTS})
    GROUP BY token HAVING doc_freq >= 5
)"""

REVIEW_TFIDF = f"""
SELECT review_id, token, count(*) AS tf,
       count(*) * ln(((SELECT count(*) FROM {data.TEXTS}) + 1) / (doc_freq + 1)) AS weight
FROM {_REVIEW_TOKENS} JOIN {_VOCABULARY} USING (token) GROUP BY review_id, token, doc_freq
"""

UNSEEN_TOKEN_RATE = f"""
WITH known AS (
    SELECT review_id, count(*) AS n_known
    FROM {_REVIEW_TOKENS} JOIN {_VOCABULARY} USING (token) GROUP BY review_id
)
SELECT year(date)::INT AS year, count(*) AS n_reviews,
       sum(len({data.tokens("text")}))::BIGINT AS n_tokens,
       (n_tokens - coalesce(sum(n_known), 0))::BIGINT AS n_unseen,
       n_unseen / nullif(n_tokens, 0) AS unseen_share, count(*) - count(n_known) AS n_blind
FROM {data.REVIEWS} LEFT JOIN known USING (review_id) WHERE date IS NOT NULL GROUP BY 1
"""

DECEPTIVE_TOKEN_CONTRAST = f"""
WITH examples AS MATERIALIZED {data.EXAMPLES},
counts AS (
    SELECT token, count(*) FILTER (label = 0) AS n_deceptive,
           count(*) FILTER (label = 1) AS n_genuine
    FROM (SELECT DISTINCT user_id, label, unnest({data.tokens("review")}) AS token FROM examples)
    GROUP BY token HAVING count(*) >= 5
)
SELECT *, ((n_deceptive + 1) / (SELECT count(*) + 2 FROM examples WHERE label = 0))
          / ((n_genuine + 1) / (SELECT count(*) + 2 FROM examples WHERE label = 1)) AS ratio
FROM counts
"""

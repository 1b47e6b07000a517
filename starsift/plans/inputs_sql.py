"""DuckDB SQL equivalents of the plans in :mod:`starsift.plans.inputs`."""

from starsift.plans import dataset_sql as data

READ_REVIEW_JSON = f"SELECT * EXCLUDE (arrived_at) FROM {data.REVIEW_RECORDS}"

READ_BUSINESS_JSON = f"SELECT * EXCLUDE (arrived_at) FROM {data.BUSINESS_RECORDS}"

READ_USER_JSON = f"SELECT * EXCLUDE (arrived_at) FROM {data.USER_RECORDS}"

QUARANTINE_FEED_LINES = rf"""
SELECT line_id, kind,
       CASE WHEN kind NOT IN ('review', 'business', 'user') THEN 'unknown_kind'
            WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]*') THEN 'blank'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            ELSE 'no_id' END AS reason,
       line
FROM {data.FEED} WHERE record_id IS NULL
"""

READ_LABEL_LINES = f"SELECT * FROM {data.LABEL_LINES}"

READ_CONTENT_LINES = f"SELECT * FROM {data.CONTENT_LINES}"

READ_LEMMA_DICTIONARY = f"SELECT * FROM {data.DICTIONARY}"

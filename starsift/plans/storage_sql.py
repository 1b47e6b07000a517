"""DuckDB SQL equivalents of the plans in :mod:`starsift.plans.storage`."""

from starsift.plans import dataset_sql as data


def _upsert_query(target: str, changes: str, key: str) -> str:
    return f"""
WITH changes AS (SELECT * FROM {changes})
SELECT * FROM changes UNION ALL SELECT * FROM {target} ANTI JOIN changes USING ({key})
"""


UPSERT_REVIEWERS = _upsert_query(
    "(SELECT user_id, average_stars, review_count, member_since FROM reviewers)",
    f"(SELECT * EXCLUDE (arrived_at, line_id) FROM {data.latest_per_key(data.USER_RECORDS, 'user_id')})",
    "user_id",
)

_QUALIFYING_RECORDS = (
    f"(SELECT * FROM {data.BUSINESS_RECORDS} WHERE {data.IS_RESTAURANT})"
)

UPSERT_RESTAURANTS = _upsert_query(
    data.RESTAURANTS,
    f"(SELECT {data.RESTAURANT_COLUMNS} FROM {data.latest_per_key(_QUALIFYING_RECORDS, 'business_id')})",
    "b_id",
)

UPSERT_REVIEWS = _upsert_query(
    data.STORED_REVIEWS, data.STORED_FEED_REVIEWS, "review_id"
)

RESUME_INCREMENTAL_LOAD = f"""
WITH starting AS (
    SELECT 'review' AS kind, review_id AS record_id FROM reviews
    UNION SELECT 'business', business_id FROM businesses
    UNION SELECT 'user', user_id FROM reviewers
), lines AS (
    SELECT arrived_at::DATE AS day, kind,
           CASE WHEN f.record_id IS NULL THEN 'rejected'
                WHEN s.record_id IS NULL AND row_number() OVER (
                    PARTITION BY kind, f.record_id ORDER BY arrived_at, line_id) = 1 THEN 'inserted'
                ELSE 'replaced' END AS fate
    FROM {data.FEED} f LEFT JOIN starting s USING (kind, record_id)
    WHERE kind IN ('review', 'business', 'user')
)
SELECT day, kind, count(*) AS n_lines, count(*) FILTER (fate = 'rejected') AS n_rejected,
       count(*) FILTER (fate = 'inserted') AS n_inserted,
       count(*) FILTER (fate = 'replaced') AS n_replaced
FROM lines GROUP BY ALL
"""

EXPORT_REVIEWS_CSV = f"SELECT * FROM {data.REVIEWS}"

DASHBOARD_EXTRACT = f"""
SELECT review_id, business_id, zip_code, user_id, r_stars, r_date, year(r_date)::INT AS year,
       name, city, b.state, pricerange, b_stars, county, avg_income, member_since,
       u.review_count AS user_review_count
FROM {data.STORED_REVIEWS}
JOIN {data.RESTAURANTS} b ON b_id = business_id
JOIN {data.INCOME} USING (zip_code)
LEFT JOIN reviewers u USING (user_id)
"""

_FOOD_STATES = """(
    VALUES ('arizona', 'az'), ('alabama', 'al'), ('louisiana', 'la'), ('south carolina', 'sc'),
           ('vermont', 'vt')
) AS states(state_name, code)"""

_FOOD_PLACES = """(
    SELECT business_id AS b_id, state, postal_code FROM businesses
    WHERE is_open = 1 AND state IN ('AZ', 'AL', 'LA', 'SC', 'VT') AND contains(categories, 'Food')
)"""


def _keys(income: str, businesses: str) -> str:
    return f"""(
    SELECT 'income' AS table_name, zip_code AS key, upper(state) AS state FROM {income}
    UNION SELECT 'business', b_id, state FROM {businesses}
    UNION SELECT 'review', review_id, state FROM reviews JOIN {businesses} ON b_id = business_id
          WHERE postal_code IN (SELECT zip_code FROM {income})
)"""


ADD_MARKET_TO_STORE = f"""
SELECT table_name, coalesce(market.state, loaded.state) AS state,
       count(*) - count(loaded.state) AS n_added, count(market.state || loaded.state) AS n_replaced,
       count(*) - count(market.state) AS n_untouched, count(*) AS n_rows
FROM {_keys(data.INCOME, data.RESTAURANTS)} loaded
FULL JOIN {_keys(data.income_by("short_name", data.areas_for_states(_FOOD_STATES)), _FOOD_PLACES)} market
    USING (table_name, key)
GROUP BY ALL
"""


def _profile(table_name: str, relation: str) -> str:
    return f"""
SELECT '{table_name}' AS table_name, column_name, unnest(profile) FROM (
    SELECT struct_pack(
        n_rows := count(*), n_null := count(*) - count(COLUMNS(*)),
        n_distinct := count(DISTINCT COLUMNS(*)),
        n_chars := CASE WHEN typeof(min(COLUMNS(*))) = 'VARCHAR'
                        THEN coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0)::BIGINT END)
    FROM {relation}
) UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
"""


MIGRATE_STORE = " UNION ALL ".join(
    [
        _profile("user", "reviewers"),
        _profile("income", data.INCOME),
        _profile("business", data.RESTAURANTS),
        _profile("review", data.STORED_REVIEWS),
    ]
)

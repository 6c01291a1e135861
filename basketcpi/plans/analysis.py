"""Jobs that explain price indexes and spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcpi.operators import analysis as A
from basketcpi.operators import baskets as B
from basketcpi.operators import prices as P
from basketcpi.operators import segments as S
from basketcpi.operators import tickets as K
from basketcpi.operators import transactions as T
from basketcpi.plans import common
from basketcpi.plans.common import INDEX_CTE, PRICES_CTE, WEIGHTS_CTE
from basketcpi.sources import inputs
from basketcpi.sources.storage import TableStore


def _stored_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``monthly_weights``, written once for jobs that read them along two ways."""
    return common.materialized(spark, common.weights(spark, folder), "monthly_weights")


def inflation_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which buckets drive each user's cost of living."""
    weights, norm = _stored_weights(spark, folder), common.cpi_norm(spark, folder)
    return A.inflation_drivers(common.index_from(weights, norm), B.base_weights(weights), norm)


def spend_growth_split(spark: SparkSession, folder: str) -> DataFrame:
    """What prices did to each user's yearly change of spending, and what buying more or less did."""
    return A.spend_growth_split(common.weights(spark, folder), common.cpi_norm(spark, folder))


def regional_index(spark: SparkSession, folder: str) -> DataFrame:
    """A price index per state beside the official one."""
    landed = inputs.card_transactions(spark, folder)
    clean = T.clean_transactions(T.raw_text(landed, "state"), "state")
    purchases = T.categorize_with_bucket(T.positive_spend(clean, "state"), inputs.category_codes(spark, folder), "state")
    norm = common.cpi_norm(spark, folder)
    return A.regional_index(purchases, norm, P.headline_cpi(norm))


def index_dispersion_by_bucket_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How the spread of personal indexes relates to what users buy."""
    weights = _stored_weights(spark, folder)
    return A.index_dispersion(common.index_from(weights, common.cpi_norm(spark, folder)), B.base_weights(weights))


def index_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How revised official prices moved users' indexes."""
    weights = _stored_weights(spark, folder)
    first, latest = (
        common.index_from(weights, P.normalize_cpi(common.cpi_series(spark, folder, first_published=first)))
        for first in (True, False)
    )
    return A.index_revisions(first, latest)


def chained_index(spark: SparkSession, folder: str) -> DataFrame:
    """An index whose basket follows each user's spending, beside the one with the fixed basket."""
    weights = _stored_weights(spark, folder)
    norm = common.materialized(spark, common.cpi_norm(spark, folder), "cpi_norm")
    return A.chained_index(weights, norm, common.index_from(weights, norm))


def delivery_error_impact(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Whose published index was wrong for repeated deliveries and split card numbers.

    The repaired transactions are stored as ``card_transactions_repaired``.
    """
    store = store or common.warehouse(spark)
    landed, codes = inputs.card_transactions(spark, folder), inputs.category_codes(spark, folder)
    store.write(T.repair_deliveries(landed), "card_transactions_repaired")
    norm = common.materialized(spark, common.cpi_norm(spark, folder), "cpi_norm")
    published, repaired = (
        common.index_from(common.weights_from_clean(T.clean_transactions(T.raw_text(rows)), codes), norm)
        for rows in (landed, store.read("card_transactions_repaired"))
    )
    return A.index_differences(published, repaired)


def late_spend_estimate(spark: SparkSession, folder: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Estimate what recent months' spending will come to once late files have landed."""
    clean = T.clean_transactions(T.raw_text(inputs.card_transactions(spark, folder), "landed_at"), "landed_at")
    purchases = T.categorize_with_bucket(T.positive_spend(clean, "landed_at"), inputs.category_codes(spark, folder), "landed_at")
    return A.late_spend_estimate(purchases, cutoff)


def spending_segments(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Users sorted into eight typical spending mixes.

    Each segment's size and mean shares are stored as ``spending_segment_profiles``.
    """
    store = store or common.warehouse(spark)
    mixes = common.materialized(spark, S.spending_mix(common.bucketed(spark, folder)), "spending_mix")
    assigned = S.assign_segments(mixes, S.mix_centres(mixes))
    profiles = common.materialized(spark, S.segment_profiles(assigned), "segment_profiles")
    store.write(profiles.drop("_nearest"), "spending_segment_profiles")
    return S.spending_segments(assigned, profiles)


def ticket_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether people's own purchases get dearer faster than official prices."""
    return K.ticket_inflation(common.bucketed(spark, folder), common.cpi_norm(spark, folder))


_YEARLY_CTE = r"""
yearly AS (
  SELECT n.category, n.month, n.cpi_index AS p, b.cpi_index AS q
  FROM cpi_norm n JOIN cpi_norm b ON b.category = n.category AND n.month = CAST(b.month + INTERVAL 12 MONTH AS DATE)
)"""

INFLATION_DRIVERS_SQL = f"""WITH {INDEX_CTE}, {_YEARLY_CTE},
basket AS (SELECT cc_num, category, sum(w0) AS w0 FROM base_weights GROUP BY cc_num, category),
priced AS (
  SELECT i.cc_num, i.month, b.category, b.w0, y.p, y.q,
         sum(b.w0 * y.q) OVER (PARTITION BY i.cc_num, i.month) AS d, sum(b.w0 * y.p) OVER (PARTITION BY i.cc_num, i.month) AS e
  FROM personal_index i JOIN basket b ON b.cc_num = i.cc_num JOIN yearly y ON y.category = b.category AND y.month = i.month
)
SELECT cc_num, month, category, w0, 100 * (p / q - 1) AS price_change, 100 * w0 * (p - q) / d AS points, 100 * (e - d) / d AS inflation
FROM priced"""

SPEND_GROWTH_SPLIT_SQL = f"""WITH {WEIGHTS_CTE}, {PRICES_CTE}, {_YEARLY_CTE},
active AS (SELECT DISTINCT cc_num, month FROM monthly_weights),
pairs AS (
  SELECT a.cc_num, a.month, b.month AS before FROM active a
  JOIN active b ON a.cc_num = b.cc_num AND a.month = CAST(b.month + INTERVAL 12 MONTH AS DATE)
),
spent AS (SELECT cc_num, month, category, sum(spend) AS spend FROM monthly_spend GROUP BY cc_num, month, category),
buckets AS (SELECT DISTINCT category FROM spent),
sides AS (
  SELECT p.cc_num, p.month, k.category, coalesce(n.spend, 0.0) AS spend, coalesce(b.spend, 0.0) AS spend_before
  FROM pairs p CROSS JOIN buckets k
  LEFT JOIN spent n ON n.cc_num = p.cc_num AND n.month = p.month AND n.category = k.category
  LEFT JOIN spent b ON b.cc_num = p.cc_num AND b.month = p.before AND b.category = k.category
  WHERE n.spend IS NOT NULL OR b.spend IS NOT NULL
)
SELECT s.cc_num, s.month, s.category, s.spend, s.spend_before,
       s.spend_before * (y.p / y.q - 1) AS price_effect, s.spend - s.spend_before * y.p / y.q AS volume_effect
FROM sides s LEFT JOIN yearly y ON y.category = s.category AND y.month = s.month"""

REGIONAL_INDEX_SQL = f"""WITH {PRICES_CTE},
kept AS (
  SELECT state, coalesce(cc_num, 'nan') AS cc_num, category,
         CAST(date_trunc('month', try_strptime(replace(trans_date_trans_time, 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
         TRY_CAST(amt AS DOUBLE) AS spend
  FROM card_transactions
  WHERE regexp_full_match(trans_date_trans_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND regexp_full_match(amt, '[+-]?[0-9]+(\\.[0-9]+)?') AND isfinite(TRY_CAST(amt AS DOUBLE)) AND TRY_CAST(amt AS DOUBLE) > 0
),
spent AS (
  SELECT k.state, k.month, k.cc_num, coalesce(c.bucket, 'Other') AS category, k.spend
  FROM kept k LEFT JOIN category_codes c ON c.raw_code = k.category WHERE k.month IS NOT NULL
),
months AS (SELECT state, month, count(DISTINCT cc_num) AS cards FROM spent GROUP BY state, month),
based AS (SELECT *, min(month) OVER (PARTITION BY state) AS base FROM spent),
basket AS (
  SELECT state, category, sum(spend) / sum(sum(spend)) OVER (PARTITION BY state) AS share
  FROM based WHERE month = base GROUP BY state, category
)
SELECT m.state, m.month, CAST(round(CAST(sum(b.share * n.cpi_index) AS DECIMAL(38,10)), 2) AS DOUBLE) AS regional_cpi,
       any_value(h.cpi_index) AS headline_cpi, any_value(m.cards) AS cards
FROM months m JOIN basket b ON b.state IS NOT DISTINCT FROM m.state
JOIN cpi_norm n ON n.category = b.category AND n.month = m.month
LEFT JOIN cpi_norm h ON h.category = 'Other' AND h.month = m.month
GROUP BY m.state, m.month"""

INDEX_DISPERSION_BY_BUCKET_MIX_SQL = f"""WITH {INDEX_CTE},
buckets AS (SELECT unnest(['Groceries', 'Restaurants & Dining', 'Gas & Transport', 'Health & Fitness', 'Other']) AS category),
basket AS (
  SELECT cc_num, category, CAST(round(CAST(sum(w0) AS DECIMAL(38,10)), 6) AS DOUBLE) AS share FROM base_weights GROUP BY cc_num, category
),
points AS (
  SELECT i.month, k.category, i.personal_cpi AS y, coalesce(b.share, 0.0) AS x
  FROM personal_index i CROSS JOIN buckets k LEFT JOIN basket b ON b.cc_num = i.cc_num AND b.category = k.category
)
SELECT month, category, count(*) AS users, stddev_pop(y) AS index_stddev, avg(x) AS mean_share,
       CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 0.0 ELSE regr_slope(y, x) END AS slope,
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE corr(y, x) END AS correlation
FROM points GROUP BY month, category"""

INDEX_REVISIONS_SQL = f"""WITH {INDEX_CTE},
first_series AS (
  SELECT o.month, b.bucket AS category, arg_min(o.value, (o.fetched_at, o.response_id)) AS value
  FROM valid_obs o JOIN series_buckets b ON o.series_id = b.series_id
  WHERE year(o.month) BETWEEN 2018 AND 2030 GROUP BY o.month, b.bucket
),
first_base AS (SELECT category, arg_min(value, month) AS base_val FROM first_series GROUP BY category),
first_index AS (
  SELECT u.cc_num, u.month, CAST(round(CAST(sum(b.w0 * (s.value / f.base_val * 100.0)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS first_cpi
  FROM active_months u JOIN base_weights b ON u.cc_num = b.cc_num
  JOIN first_series s ON s.category = b.category AND s.month = u.month JOIN first_base f ON f.category = s.category
  GROUP BY u.cc_num, u.month
)
SELECT f.cc_num, f.month, f.first_cpi, p.personal_cpi AS latest_cpi, p.personal_cpi - f.first_cpi AS revision
FROM first_index f JOIN personal_index p ON p.cc_num = f.cc_num AND p.month = f.month
WHERE f.first_cpi <> p.personal_cpi"""

CHAINED_INDEX_SQL = f"""WITH {INDEX_CTE},
shares AS (SELECT cc_num, month, category, sum(weight) AS share FROM monthly_weights GROUP BY cc_num, month, category),
steps AS (SELECT cc_num, month, lag(month) OVER (PARTITION BY cc_num ORDER BY month) AS before FROM active_months),
buckets AS (SELECT DISTINCT category FROM cpi_norm),
moves AS (
  SELECT s.cc_num, s.month, (coalesce(a.share, 0) + coalesce(b.share, 0)) / 2 AS v,
         (SELECT arg_max(n.cpi_index, n.month) FROM cpi_norm n WHERE n.category = k.category AND n.month <= s.month) AS q,
         (SELECT arg_max(n.cpi_index, n.month) FROM cpi_norm n WHERE n.category = k.category AND n.month <= s.before) AS p
  FROM steps s CROSS JOIN buckets k
  LEFT JOIN shares a ON a.cc_num = s.cc_num AND a.month = s.month AND a.category = k.category
  LEFT JOIN shares b ON b.cc_num = s.cc_num AND b.month = s.before AND b.category = k.category
),
moved AS (
  SELECT cc_num, month, sum(v * ln(q / p)) / sum(v) AS step FROM moves WHERE p > 0 AND q > 0 AND v > 0 GROUP BY cc_num, month
)
SELECT s.cc_num, s.month, 100 * exp(sum(coalesce(m.step, 0.0)) OVER (PARTITION BY s.cc_num ORDER BY s.month)) AS chained_cpi, i.personal_cpi
FROM steps s LEFT JOIN moved m ON m.cc_num = s.cc_num AND m.month = s.month
LEFT JOIN personal_index i ON i.cc_num = s.cc_num AND i.month = s.month"""

_REPAIRED_CTE = INDEX_CTE.replace("FROM card_transactions", r"""FROM (
    SELECT DISTINCT * EXCLUDE (source_file, landed_at) REPLACE (regexp_replace(cc_num, '^\s+|\s+$', '', 'g') AS cc_num)
    FROM card_transactions)""")

DELIVERY_ERROR_IMPACT_SQL = f"""SELECT cc_num, month, p.personal_cpi AS published_cpi, r.personal_cpi AS repaired_cpi
FROM (WITH {INDEX_CTE} SELECT * FROM personal_index) p
FULL JOIN (WITH {_REPAIRED_CTE} SELECT * FROM personal_index) r USING (cc_num, month)
WHERE p.personal_cpi IS DISTINCT FROM r.personal_cpi"""

LATE_SPEND_ESTIMATE_SQL = r"""WITH kept AS (
  SELECT coalesce(c.bucket, 'Other') AS category, t.landed_at, TRY_CAST(t.amt AS DOUBLE) AS spend,
         CAST(date_trunc('month', try_strptime(replace(trans_date_trans_time, 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS DATE) AS month
  FROM card_transactions t LEFT JOIN category_codes c ON c.raw_code = t.category
  WHERE regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(amt, '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(amt AS DOUBLE)) AND TRY_CAST(amt AS DOUBLE) > 0
),
aged AS (
  SELECT *, landed_at < TIMESTAMP '2024-07-01' AS known, greatest(0, date_diff('month', month, CAST(landed_at AS DATE))) AS age,
         date_diff('month', month, DATE '2024-07-01') AS back
  FROM kept WHERE month < DATE '2024-07-01'
),
factors AS (
  SELECT category, a, coalesce(sum(spend) FILTER (age <= a + 1) / nullif(sum(spend) FILTER (age <= a), 0), 1) AS factor
  FROM aged, range(0, 100) r(a) WHERE known AND back > a + 1 GROUP BY category, a
),
months AS (
  SELECT category, month, back, sum(spend) FILTER (known) AS landed_spend, sum(spend) AS final_spend FROM aged GROUP BY category, month, back
)
SELECT category, month, landed_spend,
       landed_spend * coalesce((SELECT product(factor) FROM factors f WHERE f.category = m.category AND f.a >= m.back - 1), 1) AS estimated_spend,
       final_spend
FROM months m WHERE landed_spend IS NOT NULL"""

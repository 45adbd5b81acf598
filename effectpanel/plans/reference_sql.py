"""Reference SQL for the jobs in :mod:`effectpanel.plans.jobs`.

Each constant states, in plain SQL over the landed tables (registered as
views named ``rx_claims``, ``payments``, ``brand_catalog`` and
``fetch_manifest``), what one job returns. They are written for an embedded
single-process SQL engine (DuckDB dialect) and serve as an independent check
of the Spark jobs on small tables; they are not used to run the study.
"""

from __future__ import annotations

# A plain decimal number: optional sign, digits, optional fraction.
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_NUMBER}) THEN CAST({col} AS DOUBLE) END"


def _date(col: str) -> str:
    mdy = "'([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})'"
    ymd = "'([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})'"
    return f"""CASE
      WHEN regexp_full_match({col}, {mdy}) THEN try_cast(
        regexp_extract({col}, {mdy}, 3) || '-' || lpad(regexp_extract({col}, {mdy}, 1), 2, '0')
        || '-' || lpad(regexp_extract({col}, {mdy}, 2), 2, '0') AS DATE)
      WHEN regexp_full_match({col}, {ymd}) THEN try_cast(
        regexp_extract({col}, {ymd}, 1) || '-' || lpad(regexp_extract({col}, {ymd}, 2), 2, '0')
        || '-' || lpad(regexp_extract({col}, {ymd}, 3), 2, '0') AS DATE)
    END::TIMESTAMP"""


def _names(brand_list: str) -> str:
    """True when a product slot, upper-cased and edge-stripped, is in the list."""
    slots = [f"Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_{i}" for i in range(1, 6)]
    tests = [
        f"coalesce(upper(regexp_replace({s}, '^\\s+|\\s+$', '', 'g')) IN ({brand_list}), false)"
        for s in slots
    ]
    return "(" + " OR ".join(tests) + ")"


_ALL_BRANDS = "SELECT upper(brand) FROM brand_catalog"

# Prescribing facts of the outcome brands, typed, with clean keys.
LOADED_CLAIMS_SQL = f"""
SELECT nullif(regexp_replace(c.Prscrbr_NPI, '\\s', '', 'g'), '') AS npi,
       c.Prscrbr_Type AS specialty, c.Prscrbr_State_Abrvtn AS state,
       c.Brnd_Name AS brand, c.Gnrc_Name AS generic,
       {_num('c.Tot_Clms')} AS claims, {_num('c.Tot_Drug_Cst')} AS cost,
       {_num('c.Tot_30day_Fills')} AS fills, {_num('c.Tot_Day_Suply')} AS day_supply,
       {_num('c.Tot_Benes')} AS beneficiaries, CAST(c.year AS INTEGER) AS year
FROM rx_claims c
JOIN brand_catalog b ON c.Brnd_Name = b.brand AND b.has_outcomes
WHERE nullif(regexp_replace(c.Prscrbr_NPI, '\\s', '', 'g'), '') IS NOT NULL
"""

# Payment lines naming a studied brand, typed, teaching hospitals out, clean keys.
LOADED_PAYMENTS_SQL = f"""
SELECT Covered_Recipient_Type AS recipient_type,
       nullif(regexp_replace(Covered_Recipient_NPI, '\\s', '', 'g'), '') AS npi,
       Covered_Recipient_Specialty_1 AS specialty, Recipient_State AS state,
       {_num('Total_Amount_of_Payment_USDollars')} AS amount,
       Number_of_Payments_Included_in_Total_Amount AS n_payments,
       {_date('Date_of_Payment')} AS paid_on,
       Nature_of_Payment_or_Transfer_of_Value AS nature,
       Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name AS manufacturer,
       Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_1 AS product_1,
       Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_2 AS product_2,
       Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_3 AS product_3,
       Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_4 AS product_4,
       Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_5 AS product_5,
       CAST(year AS INTEGER) AS year
FROM payments
WHERE {_names(_ALL_BRANDS)}
  AND Covered_Recipient_Type IS DISTINCT FROM 'Covered Recipient Teaching Hospital'
  AND nullif(regexp_replace(Covered_Recipient_NPI, '\\s', '', 'g'), '') IS NOT NULL
"""

# Lines read and kept by the product test per file year.
INGEST_AUDIT_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, count(*) AS lines_read,
       count(*) FILTER (WHERE {_names(_ALL_BRANDS)}) AS lines_kept
FROM payments GROUP BY year ORDER BY year
"""


def _focus(slug: str, brand: str) -> str:
    test = _names(f"'{brand.upper()}'").replace(
        "Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_", "product_"
    )
    return f"""count(*) FILTER (WHERE {test}) AS pay_n_{slug},
       coalesce(sum(amount) FILTER (WHERE {test}), 0) AS pay_usd_{slug},
       min(paid_on) FILTER (WHERE {test}) AS first_pay_{slug}"""


# The prescriber-by-year panel: outcomes, exposure and priors. The focus
# brands of the catalog are Semavira and Tirzora.
PANEL_SQL = f"""
WITH facts AS ({LOADED_CLAIMS_SQL}),
events AS ({LOADED_PAYMENTS_SQL}),
cat AS (SELECT brand, drug_class, load_order FROM brand_catalog),
outcomes AS (
  SELECT f.npi, f.year,
         coalesce(sum(claims), 0) AS rx_total,
         coalesce(sum(cost), 0) AS cost_total,
         coalesce(sum(beneficiaries), 0) AS beneficiaries,
         count(DISTINCT f.brand) AS n_drugs,
         arg_min(specialty, (load_order, specialty)) FILTER (WHERE specialty IS NOT NULL) AS specialty,
         arg_min(state, (load_order, state)) FILTER (WHERE state IS NOT NULL) AS state,
         coalesce(sum(claims) FILTER (WHERE drug_class = 'GLP-1'), 0) AS rx_glp1,
         coalesce(sum(claims) FILTER (WHERE drug_class = 'SGLT2'), 0) AS rx_sglt2,
         coalesce(sum(claims) FILTER (WHERE f.brand = 'Semavira'), 0) AS rx_semavira,
         coalesce(sum(claims) FILTER (WHERE f.brand = 'Tirzora'), 0) AS rx_tirzora
  FROM facts f JOIN cat ON f.brand = cat.brand
  GROUP BY f.npi, f.year
),
exposure AS (
  SELECT npi, year, count(*) AS pay_n,
         count(*) FILTER (WHERE contains(lower(coalesce(nature, '')), 'food')) AS pay_n_meal,
         count(*) FILTER (WHERE contains(lower(coalesce(nature, '')), 'faculty')
                            OR contains(lower(coalesce(nature, '')), 'speaker')
                            OR contains(lower(coalesce(nature, '')), 'consulting')) AS pay_n_speaker,
         count(*) FILTER (WHERE contains(lower(coalesce(nature, '')), 'travel')
                            OR contains(lower(coalesce(nature, '')), 'lodging')) AS pay_n_travel,
         coalesce(sum(amount), 0) AS pay_usd,
         coalesce(max(amount), 0) AS pay_max,
         min(paid_on) AS first_pay_date,
         count(DISTINCT manufacturer) AS n_manufacturers,
         {_focus('semavira', 'Semavira')},
         {_focus('tirzora', 'Tirzora')}
  FROM events GROUP BY npi, year
),
joined AS (
  SELECT o.*,
         coalesce(e.pay_n, 0) AS pay_n, coalesce(e.pay_n_meal, 0) AS pay_n_meal,
         coalesce(e.pay_n_speaker, 0) AS pay_n_speaker, coalesce(e.pay_n_travel, 0) AS pay_n_travel,
         coalesce(e.pay_n_semavira, 0) AS pay_n_semavira, coalesce(e.pay_n_tirzora, 0) AS pay_n_tirzora,
         coalesce(e.pay_usd, 0) AS pay_usd, coalesce(e.pay_max, 0) AS pay_max,
         coalesce(e.pay_usd_semavira, 0) AS pay_usd_semavira,
         coalesce(e.pay_usd_tirzora, 0) AS pay_usd_tirzora,
         e.first_pay_date, e.first_pay_semavira, e.first_pay_tirzora, e.n_manufacturers
  FROM outcomes o LEFT JOIN exposure e ON o.npi = e.npi AND o.year = e.year
)
SELECT npi, year, rx_total, cost_total, beneficiaries, n_drugs, specialty, state,
       rx_glp1, rx_sglt2, rx_semavira, rx_tirzora,
       pay_n, pay_n_meal, pay_n_speaker, pay_n_travel, pay_n_semavira, pay_n_tirzora,
       pay_usd, pay_max, pay_usd_semavira, pay_usd_tirzora,
       first_pay_date, first_pay_semavira, first_pay_tirzora, n_manufacturers,
       pay_n >= 1 AS promoted, pay_n >= 3 AS promoted_strict,
       lag(rx_total) OVER w AS rx_total_prior,
       lag(rx_glp1) OVER w AS rx_glp1_prior,
       lag(pay_n) OVER w AS pay_n_prior,
       lag(rx_total) OVER w - lag(rx_total, 2) OVER w AS rx_trend_prior
FROM joined
WINDOW w AS (PARTITION BY npi ORDER BY year)
"""

PANEL_SUMMARY_SQL = f"""
WITH panel AS ({PANEL_SQL})
SELECT year, count(*) AS rows, count(DISTINCT npi) AS units,
       count(*) FILTER (WHERE pay_n >= 1) AS exposed,
       count(*) FILTER (WHERE pay_n >= 1) / count(*) AS exposed_share,
       avg(rx_total) AS mean_rx
FROM panel GROUP BY GROUPING SETS ((year), ())
"""

# Analyses over the last two panel years (pre, post).
_YEARS = """
years AS (SELECT max(year) AS post,
                 (SELECT max(year) FROM panel WHERE year < (SELECT max(year) FROM panel)) AS pre
          FROM panel)"""

TWO_PERIOD_COHORT_SQL = f"""
WITH panel AS ({PANEL_SQL}), {_YEARS}
SELECT a.npi, a.specialty,
       CASE WHEN b.pay_n >= 1 THEN 1 ELSE 0 END AS treated,
       a.rx_total, a.rx_glp1, a.rx_sglt2, a.cost_total, a.beneficiaries,
       CAST(a.n_drugs AS DOUBLE) AS n_drugs, a.rx_total AS y_pre, b.rx_total AS y_post
FROM panel a JOIN panel b ON a.npi = b.npi, years
WHERE a.year = years.pre AND b.year = years.post AND a.pay_n = 0
"""

NAIVE_GAP_SQL = f"""
WITH panel AS ({PANEL_SQL}), post AS (SELECT * FROM panel WHERE year = (SELECT max(year) FROM panel)),
m AS (SELECT count(*) FILTER (WHERE pay_n >= 1) AS n_exposed,
             count(*) FILTER (WHERE pay_n < 1) AS n_unexposed,
             avg(rx_total) FILTER (WHERE pay_n >= 1) AS mean_exposed,
             avg(rx_total) FILTER (WHERE pay_n < 1) AS mean_unexposed FROM post)
SELECT n_exposed, n_unexposed, mean_exposed, mean_unexposed,
       mean_exposed - mean_unexposed AS gap,
       CASE WHEN mean_unexposed <> 0 THEN mean_exposed / mean_unexposed END AS ratio
FROM m
"""

BASELINE_GAP_SQL = f"""
WITH cohort AS ({TWO_PERIOD_COHORT_SQL}),
m AS (SELECT count(*) FILTER (WHERE treated = 1) AS n_treated,
             count(*) FILTER (WHERE treated = 0) AS n_control,
             avg(y_pre) FILTER (WHERE treated = 1) AS pre_treated,
             avg(y_pre) FILTER (WHERE treated = 0) AS pre_control FROM cohort)
SELECT n_treated, n_control, pre_treated, pre_control, pre_treated - pre_control AS gap FROM m
"""

DIFF_IN_DIFF_SQL = f"""
WITH cohort AS ({TWO_PERIOD_COHORT_SQL}),
m AS (SELECT avg(y_pre) FILTER (WHERE treated = 1) AS pre_treated,
             avg(y_post) FILTER (WHERE treated = 1) AS post_treated,
             avg(y_pre) FILTER (WHERE treated = 0) AS pre_control,
             avg(y_post) FILTER (WHERE treated = 0) AS post_control FROM cohort)
SELECT pre_treated, post_treated, pre_control, post_control,
       post_treated - pre_treated AS change_treated, post_control - pre_control AS change_control,
       (post_treated - pre_treated) - (post_control - pre_control) AS did
FROM m
"""

SPECIALTY_DID_SQL = f"""
WITH cohort AS ({TWO_PERIOD_COHORT_SQL}),
m AS (SELECT specialty,
             count(*) FILTER (WHERE treated = 1) AS n_treated,
             count(*) FILTER (WHERE treated = 0) AS n_control,
             avg(y_pre) FILTER (WHERE treated = 1) AS pre_treated,
             avg(y_post) FILTER (WHERE treated = 1) AS post_treated,
             avg(y_pre) FILTER (WHERE treated = 0) AS pre_control,
             avg(y_post) FILTER (WHERE treated = 0) AS post_control
      FROM cohort GROUP BY specialty)
SELECT specialty, n_treated, n_control, pre_treated, post_treated, pre_control, post_control,
       post_treated - pre_treated AS change_treated, post_control - pre_control AS change_control,
       (post_treated - pre_treated) - (post_control - pre_control) AS did
FROM m
"""

BALANCED_UNITS_SQL = f"""
WITH panel AS ({PANEL_SQL})
SELECT npi FROM panel GROUP BY npi
HAVING count(DISTINCT year) = (SELECT count(DISTINCT year) FROM panel)
"""

FULL_HISTORY_COHORT_SQL = f"""
WITH panel AS ({PANEL_SQL}), post AS (SELECT max(year) AS y FROM panel)
SELECT npi, CASE WHEN max(pay_n) FILTER (WHERE year = (SELECT y FROM post)) >= 1 THEN 1 ELSE 0 END AS treated
FROM panel GROUP BY npi
HAVING count(DISTINCT year) = (SELECT count(DISTINCT year) FROM panel)
   AND coalesce(max(pay_n) FILTER (WHERE year < (SELECT y FROM post)), 0) = 0
"""

GROUP_TRENDS_SQL = f"""
WITH panel AS ({PANEL_SQL}), cohort AS ({FULL_HISTORY_COHORT_SQL}),
m AS (SELECT p.year,
             count(*) FILTER (WHERE c.treated = 1) AS n_treated,
             count(*) FILTER (WHERE c.treated = 0) AS n_control,
             avg(p.rx_total) FILTER (WHERE c.treated = 1) AS mean_treated,
             avg(p.rx_total) FILTER (WHERE c.treated = 0) AS mean_control
      FROM panel p JOIN cohort c ON p.npi = c.npi GROUP BY p.year)
SELECT year, n_treated, n_control, mean_treated, mean_control, mean_treated - mean_control AS gap FROM m
"""

SELECTION_SHARE_SQL = f"""
WITH n AS ({NAIVE_GAP_SQL}), d AS ({DIFF_IN_DIFF_SQL})
SELECT n.gap AS naive_gap, d.did,
       CASE WHEN n.gap <> 0 THEN d.did / n.gap END AS effect_share,
       CASE WHEN n.gap <> 0 THEN 1 - d.did / n.gap END AS selection_share
FROM n, d
"""

PIVOT_PERIODS_SQL = f"""
WITH panel AS ({PANEL_SQL})
SELECT npi,
       avg(rx_total) FILTER (WHERE year = 2019) AS rx_total_2019,
       avg(rx_total) FILTER (WHERE year = 2020) AS rx_total_2020,
       avg(rx_total) FILTER (WHERE year = 2021) AS rx_total_2021,
       avg(rx_total) FILTER (WHERE year = 2022) AS rx_total_2022
FROM panel GROUP BY npi
"""

ATTACH_ATTRIBUTES_SQL = f"""
WITH panel AS ({PANEL_SQL}), cohort AS ({FULL_HISTORY_COHORT_SQL}),
at_post AS (SELECT npi, specialty, state FROM panel WHERE year = (SELECT max(year) FROM panel))
SELECT c.npi, coalesce(a.specialty, 'UNKNOWN') AS specialty, coalesce(a.state, '--') AS state
FROM cohort c LEFT JOIN at_post a ON c.npi = a.npi
"""

TOP_K_SPECIALTIES_SQL = f"""
WITH sample AS ({TWO_PERIOD_COHORT_SQL}),
top AS (SELECT specialty FROM sample WHERE specialty IS NOT NULL
        GROUP BY specialty ORDER BY count(*) DESC, specialty ASC LIMIT 12)
SELECT s.npi, CASE WHEN t.specialty IS NOT NULL THEN s.specialty ELSE 'OTHER' END AS specialty_group
FROM sample s LEFT JOIN top t ON s.specialty = t.specialty
"""

PENDING_PARTITIONS_SQL = """
WITH years AS (SELECT unnest([2019, 2020, 2021, 2022, 2023]) AS year),
wanted AS (
  SELECT 'claims' AS source, b.brand AS product, y.year FROM brand_catalog b, years y WHERE b.has_outcomes
  UNION ALL
  SELECT 'payments', NULL, y.year FROM years y
),
stored AS (SELECT DISTINCT source, product, year FROM fetch_manifest WHERE status IN ('stored', 'empty'))
SELECT w.source, w.product, CAST(w.year AS INTEGER) AS year FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.source = w.source
                  AND s.product IS NOT DISTINCT FROM w.product AND s.year = w.year)
"""

EVENT_STUDY_SQL = f"""
WITH t AS ({GROUP_TRENDS_SQL}),
base AS (SELECT gap FROM t WHERE year = (SELECT max(year) FROM t WHERE year < (SELECT max(year) FROM t)))
SELECT year, gap, gap - (SELECT gap FROM base) AS rel_gap,
       gap - lag(gap) OVER (ORDER BY year) AS gap_change,
       CASE WHEN year = (SELECT max(year) FROM t) THEN 'post' ELSE 'pre' END AS phase
FROM t
"""

PLACEBO_LEVELS_SQL = f"""
WITH t AS ({GROUP_TRENDS_SQL}),
pairs AS (SELECT lag(year) OVER (ORDER BY year) AS year_from, year AS year_to,
                 gap - lag(gap) OVER (ORDER BY year) AS did FROM t)
SELECT year_from, year_to,
       CASE WHEN year_to = (SELECT max(year) FROM t) THEN 'real' ELSE 'placebo' END AS kind,
       did, abs(did) AS abs_did
FROM pairs WHERE year_from IS NOT NULL
"""

PLACEBO_GROWTH_SQL = f"""
WITH t AS ({GROUP_TRENDS_SQL}),
pairs AS (SELECT lag(year) OVER (ORDER BY year) AS year_from, year AS year_to,
                 CASE WHEN lag(mean_treated) OVER (ORDER BY year) <> 0
                      THEN 100 * (mean_treated / lag(mean_treated) OVER (ORDER BY year) - 1) END AS growth_treated,
                 CASE WHEN lag(mean_control) OVER (ORDER BY year) <> 0
                      THEN 100 * (mean_control / lag(mean_control) OVER (ORDER BY year) - 1) END AS growth_control
          FROM t)
SELECT year_from, year_to,
       CASE WHEN year_to = (SELECT max(year) FROM t) THEN 'real' ELSE 'placebo' END AS kind,
       growth_treated, growth_control, growth_treated - growth_control AS growth_gap
FROM pairs WHERE year_from IS NOT NULL
"""

TRENDS_VERDICT_SQL = f"""
WITH p AS ({PLACEBO_LEVELS_SQL}),
v AS (SELECT max(did) FILTER (WHERE kind = 'real') AS real,
             max(abs_did) FILTER (WHERE kind = 'placebo') AS worst FROM p)
SELECT real, worst, CASE WHEN worst <> 0 THEN real / worst END AS ratio,
       worst < 0.25 * abs(real) AS credible
FROM v
"""

TREND_ADJUSTED_EFFECT_SQL = f"""
WITH p AS ({PLACEBO_LEVELS_SQL}), v AS ({TRENDS_VERDICT_SQL}),
latest AS (SELECT did FROM p WHERE kind = 'placebo' ORDER BY year_to DESC LIMIT 1)
SELECT v.real, (SELECT did FROM latest) AS latest_placebo,
       v.real - abs((SELECT did FROM latest)) AS adjusted,
       v.real - (SELECT did FROM latest) AS signed_adjusted,
       v.credible
FROM v
"""

OUTCOME_NOISE_SQL = f"""
WITH panel AS ({PANEL_SQL}),
yrs AS (SELECT max(year) AS last,
               (SELECT max(year) FROM panel WHERE year < (SELECT max(year) FROM panel)) AS prev FROM panel),
lastrows AS (SELECT p.* FROM panel p, yrs WHERE p.year = yrs.last),
changes AS (SELECT a.rx_total - b.rx_total AS chg FROM panel a JOIN panel b ON a.npi = b.npi, yrs
            WHERE a.year = yrs.last AND b.year = yrs.prev),
m AS (SELECT (SELECT count(DISTINCT npi) FROM lastrows) AS units,
             (SELECT avg(rx_total) FROM lastrows) AS mean,
             (SELECT stddev_samp(rx_total) FROM lastrows) AS sd_level,
             (SELECT stddev_samp(chg) FROM changes) AS sd_change)
SELECT units, mean, sd_level, sd_change,
       CASE WHEN sd_level <> 0 THEN 1 - sd_change / sd_level END AS noise_reduction,
       CASE WHEN sd_level <> 0 THEN 1 - (sd_change / sd_level) ^ 2 END AS sample_reduction
FROM m
"""

POWER_TABLE_SQL = f"""
WITH n AS ({OUTCOME_NOISE_SQL}),
grid AS (SELECT unnest([0.20, 0.10, 0.05, 0.025, 0.01]) AS lift),
s AS (SELECT CAST(g.lift AS DOUBLE) AS lift, n.mean * g.lift AS delta, CAST(1 + (8 - 1) * 0.05 AS DOUBLE) AS design_effect,
             n.sd_level, n.sd_change, n.units FROM n, grid g)
SELECT lift, delta, design_effect,
       15.68 * sd_level ^ 2 / delta ^ 2 * design_effect AS n_level,
       15.68 * sd_change ^ 2 / delta ^ 2 * design_effect AS n_change,
       coalesce(2 * (15.68 * sd_change ^ 2 / delta ^ 2 * design_effect) <= units, false) AS feasible
FROM s
"""

HOLDOUT_COST_SQL = f"""
WITH p AS ({POWER_TABLE_SQL})
SELECT lift, n_change, n_change * delta AS forgone, n_change * delta * 900 AS cost FROM p WHERE feasible
"""

MINIMUM_DETECTABLE_EFFECT_SQL = f"""
WITH c AS ({HOLDOUT_COST_SQL})
SELECT lift, n_change, cost FROM c ORDER BY lift ASC LIMIT 1
"""

EXPERIMENT_SIZING_SQL = f"""
WITH n AS ({OUTCOME_NOISE_SQL}), p AS ({POWER_TABLE_SQL}),
mde AS (SELECT min(lift) FILTER (WHERE feasible) AS lift FROM p)
SELECT p.lift, n.units, n.mean, n.sd_level, n.sd_change, p.n_level, p.n_change, p.feasible,
       CASE WHEN p.feasible THEN p.n_change * p.delta END AS forgone,
       CASE WHEN p.feasible THEN p.n_change * p.delta * 900 END AS cost,
       coalesce(p.lift = mde.lift, false) AS is_mde
FROM p, n, mde
"""

SIZING_BY_SPECIALTY_SQL = f"""
WITH panel AS ({PANEL_SQL}),
yrs AS (SELECT max(year) AS last,
               (SELECT max(year) FROM panel WHERE year < (SELECT max(year) FROM panel)) AS prev FROM panel),
lastrows AS (SELECT p.* FROM panel p, yrs WHERE p.year = yrs.last),
changes AS (SELECT a.specialty, a.rx_total - b.rx_total AS chg
            FROM lastrows a JOIN panel b ON a.npi = b.npi, yrs WHERE b.year = yrs.prev),
levels AS (SELECT specialty, count(DISTINCT npi) AS units, avg(rx_total) AS mean,
                  stddev_samp(rx_total) AS sd_level FROM lastrows GROUP BY specialty),
chg AS (SELECT specialty, stddev_samp(chg) AS sd_change FROM changes GROUP BY specialty),
noise AS (SELECT l.*, c.sd_change FROM levels l LEFT JOIN chg c ON l.specialty IS NOT DISTINCT FROM c.specialty),
grid AS (SELECT CAST(unnest([0.20, 0.10, 0.05, 0.025, 0.01]) AS DOUBLE) AS lift),
sized AS (SELECT n.specialty, g.lift, n.mean * g.lift AS delta,
                 15.68 * n.sd_change ^ 2 / (n.mean * g.lift) ^ 2 * 1.35 AS n_change, n.units FROM noise n, grid g),
best AS (SELECT specialty, arg_min(lift, lift) AS lift, arg_min(n_change, lift) AS n_change,
                arg_min(n_change * delta * 900, lift) AS cost
         FROM sized WHERE 2 * n_change <= units GROUP BY specialty)
SELECT n.specialty, n.units, n.mean, n.sd_level, n.sd_change,
       b.lift AS mde_lift, b.n_change AS mde_n_change, b.cost AS mde_cost
FROM noise n LEFT JOIN best b ON n.specialty IS NOT DISTINCT FROM b.specialty
"""

EXPOSURE_DOSE_RESPONSE_SQL = f"""
WITH panel AS ({PANEL_SQL}), {_YEARS},
u AS (SELECT a.npi, a.rx_total AS y_pre, b.rx_total AS y_post, b.pay_n AS pay_post
      FROM panel a JOIN panel b ON a.npi = b.npi, years
      WHERE a.year = years.pre AND b.year = years.post AND a.pay_n = 0),
bands AS (SELECT * FROM (VALUES ('1', 1, 1), ('2-4', 2, 4), ('5+', 5, NULL)) b(band, lo, hi)),
ctrl AS (SELECT avg(y_post) - avg(y_pre) AS control_change FROM u WHERE pay_post = 0),
per AS (SELECT b.band, b.lo, count(*) AS units, avg(u.y_pre) AS pre_mean, avg(u.y_post) AS post_mean
        FROM u JOIN bands b ON u.pay_post >= b.lo AND (b.hi IS NULL OR u.pay_post <= b.hi)
        GROUP BY b.band, b.lo)
SELECT band, CAST(lo AS INTEGER) AS min_payments, units, pre_mean, post_mean,
       post_mean - pre_mean AS change, control_change, (post_mean - pre_mean) - control_change AS did
FROM per, ctrl
"""

PAYER_CONCENTRATION_SQL = f"""
WITH events AS ({LOADED_PAYMENTS_SQL}),
per AS (SELECT upper(regexp_replace(manufacturer, '^\\s+|\\s+$', '', 'g')) AS payer, year, npi,
               count(*) AS lines
        FROM events GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY payer, year ORDER BY lines DESC, npi) AS r
           FROM per WHERE payer IS NOT NULL AND payer <> '')
SELECT payer, year, sum(lines) AS lines, count(*) AS recipients,
       sum(lines) FILTER (WHERE r <= 10) AS top_lines,
       sum(lines) FILTER (WHERE r <= 10) / sum(lines) AS top_share
FROM ranked GROUP BY payer, year
"""

SPECIALTY_TRENDS_SQL = f"""
WITH panel AS ({PANEL_SQL}),
g AS (SELECT coalesce(specialty, 'UNKNOWN') AS specialty, year, count(*) AS units,
             count(*) FILTER (WHERE pay_n >= 1) AS promoted_units, avg(rx_total) AS mean_rx
      FROM panel GROUP BY 1, 2),
py AS (SELECT year, lag(year) OVER (ORDER BY year) AS prev FROM (SELECT DISTINCT year FROM panel))
SELECT g.specialty, g.year, g.units, g.promoted_units,
       g.promoted_units / g.units AS promoted_share,
       g.mean_rx, p.mean_rx AS prior_mean_rx,
       CASE WHEN p.mean_rx <> 0 THEN 100.0 * (g.mean_rx - p.mean_rx) / p.mean_rx END AS growth_pct
FROM g JOIN py USING (year)
LEFT JOIN g p ON p.specialty = g.specialty AND p.year = py.prev
"""

MANUFACTURER_REACH_SQL = f"""
WITH panel AS ({PANEL_SQL}),
events AS ({LOADED_PAYMENTS_SQL}),
named AS (SELECT upper(regexp_replace(manufacturer, '^\\s+|\\s+$', '', 'g')) AS payer, npi, year FROM events),
reached AS (SELECT DISTINCT payer, npi, year FROM named WHERE payer IS NOT NULL AND payer <> ''),
units AS (SELECT npi, year, coalesce(specialty, 'UNKNOWN') AS seg, rx_total FROM panel),
per_seg AS (SELECT r.payer, r.year, u.seg, count(*) AS nr, sum(u.rx_total) AS sr
            FROM reached r JOIN units u ON r.npi = u.npi AND r.year = u.year GROUP BY 1, 2, 3),
totals AS (SELECT year, seg, count(*) AS na, sum(rx_total) AS sa FROM units GROUP BY 1, 2),
j AS (SELECT p.*, t.na, t.sa, t.na - p.nr AS nu FROM per_seg p JOIN totals t USING (year, seg)),
g AS (SELECT payer, year, sum(nr) AS reached, sum(sr) / sum(nr) AS mean_rx_reached,
             sum(nr) FILTER (WHERE nu > 0) AS nm, sum(sr) FILTER (WHERE nu > 0) AS sm,
             sum(nr * (sa - sr) / nu) FILTER (WHERE nu > 0) AS em
      FROM j GROUP BY payer, year)
SELECT payer, year, reached, mean_rx_reached, coalesce(nm, 0) AS matched_reached,
       CASE WHEN nm > 0 THEN em / nm END AS expected_rx,
       CASE WHEN nm > 0 THEN (sm - em) / nm END AS reach_gap
FROM g
"""

REACH_DID_SQL = f"""
WITH panel AS ({PANEL_SQL}),
events AS ({LOADED_PAYMENTS_SQL}), {_YEARS},
both_years AS (SELECT a.npi, b.rx_total - a.rx_total AS chg, a.pay_n AS p_pre, b.pay_n AS p_post
               FROM panel a JOIN panel b ON a.npi = b.npi, years
               WHERE a.year = years.pre AND b.year = years.post),
ctl AS (SELECT count(*) AS n_control, avg(chg) AS change_control FROM both_years WHERE p_pre = 0 AND p_post = 0),
named AS (SELECT upper(regexp_replace(manufacturer, '^\\s+|\\s+$', '', 'g')) AS payer, npi, e.year
          FROM events e, years WHERE e.year IN (years.pre, years.post)),
lines AS (SELECT payer, npi,
                 count(*) FILTER (WHERE year = (SELECT pre FROM years)) AS l_pre,
                 count(*) FILTER (WHERE year = (SELECT post FROM years)) AS l_post
          FROM named WHERE payer IS NOT NULL AND payer <> '' GROUP BY payer, npi),
per AS (SELECT l.payer, count(*) AS n_reached, avg(b.chg) AS change_reached
        FROM lines l JOIN both_years b ON l.npi = b.npi
        WHERE l.l_pre = 0 AND l.l_post > 0 GROUP BY l.payer)
SELECT per.payer, per.n_reached, per.change_reached, ctl.n_control, ctl.change_control,
       per.change_reached - ctl.change_control AS did
FROM per, ctl
"""

_BALANCED = """
span AS (SELECT count(DISTINCT year) AS n, max(year) AS post FROM panel),
unit AS (SELECT npi, max(pay_n) AS ever FROM panel, span GROUP BY npi, n HAVING count(*) = n),
step AS (SELECT DISTINCT year AS year_from, lead(year) OVER (ORDER BY year) AS year_to
         FROM (SELECT DISTINCT year FROM panel)),
pairs AS (SELECT year_from, year_to, CASE WHEN year_to = post THEN 'real' ELSE 'placebo' END AS kind
          FROM step, span WHERE year_to IS NOT NULL)"""

BRAND_DESIGN_SQL = f"""
WITH panel AS ({PANEL_SQL}), {_BALANCED},
arms AS (
  SELECT 'launch' AS design, npi,
         sum(CASE WHEN year = post THEN pay_n_tirzora END) >= 1
         AND sum(CASE WHEN year < post THEN pay_n_tirzora ELSE 0 END) = 0 AS treated
  FROM panel, span GROUP BY npi
  UNION ALL
  SELECT 'classic', npi,
         sum(CASE WHEN year = post THEN pay_n_semavira END) >= 1
         AND sum(CASE WHEN year < post THEN pay_n ELSE 0 END) = 0
  FROM panel, span GROUP BY npi),
chg AS (
  SELECT design, year_from, year_to, kind, treated, ever = 0 AS control,
         CASE design WHEN 'launch' THEN b.rx_glp1 - a.rx_glp1 ELSE b.rx_semavira - a.rx_semavira END AS c
  FROM arms JOIN unit USING (npi), pairs, panel a, panel b
  WHERE a.npi = unit.npi AND b.npi = unit.npi AND a.year = year_from AND b.year = year_to)
SELECT design, year_from, year_to, kind,
       count(*) FILTER (WHERE treated) AS n_treated, count(*) FILTER (WHERE control) AS n_control,
       avg(c) FILTER (WHERE treated) AS change_treated, avg(c) FILTER (WHERE control) AS change_control,
       avg(c) FILTER (WHERE treated) - avg(c) FILTER (WHERE control) AS did
FROM chg GROUP BY design, year_from, year_to, kind
"""

REACH_EVENT_STUDY_SQL = f"""
WITH panel AS ({PANEL_SQL}), events AS ({LOADED_PAYMENTS_SQL}), {_BALANCED},
named AS (SELECT upper(regexp_replace(manufacturer, '^\\s+|\\s+$', '', 'g')) AS payer, npi, year
          FROM events WHERE year IN (SELECT year FROM panel)),
reached AS (SELECT payer, npi FROM named, span WHERE payer <> '' GROUP BY payer, npi, post HAVING min(year) = post),
chg AS (SELECT unit.npi, ever, year_from, year_to, kind, b.rx_total - a.rx_total AS c
        FROM unit, pairs, panel a, panel b
        WHERE a.npi = unit.npi AND b.npi = unit.npi AND a.year = year_from AND b.year = year_to),
ctl AS (SELECT year_from, count(*) AS n, avg(c) AS c FROM chg WHERE ever = 0 GROUP BY year_from)
SELECT payer, chg.year_from, year_to, kind, count(*) AS n_treated, coalesce(any_value(ctl.n), 0) AS n_control,
       avg(chg.c) - any_value(ctl.c) AS did
FROM reached JOIN chg USING (npi) LEFT JOIN ctl ON ctl.year_from = chg.year_from
GROUP BY payer, chg.year_from, year_to, kind
"""

# Query name -> reference SQL.
BY_QUERY = {
    "load_claims": LOADED_CLAIMS_SQL,
    "load_payments": LOADED_PAYMENTS_SQL,
    "ingest_audit": INGEST_AUDIT_SQL,
    "build_panel": PANEL_SQL,
    "panel_summary": PANEL_SUMMARY_SQL,
    "two_period_cohort": TWO_PERIOD_COHORT_SQL,
    "naive_gap": NAIVE_GAP_SQL,
    "baseline_gap": BASELINE_GAP_SQL,
    "diff_in_diff": DIFF_IN_DIFF_SQL,
    "balanced_units": BALANCED_UNITS_SQL,
    "full_history_cohort": FULL_HISTORY_COHORT_SQL,
    "group_trends": GROUP_TRENDS_SQL,
    "selection_share": SELECTION_SHARE_SQL,
    "pivot_periods": PIVOT_PERIODS_SQL,
    "attach_attributes": ATTACH_ATTRIBUTES_SQL,
    "top_k_specialties": TOP_K_SPECIALTIES_SQL,
    "pending_partitions": PENDING_PARTITIONS_SQL,
    "event_study": EVENT_STUDY_SQL,
    "placebo_levels": PLACEBO_LEVELS_SQL,
    "placebo_growth": PLACEBO_GROWTH_SQL,
    "trends_verdict": TRENDS_VERDICT_SQL,
    "trend_adjusted_effect": TREND_ADJUSTED_EFFECT_SQL,
    "outcome_noise": OUTCOME_NOISE_SQL,
    "power_table": POWER_TABLE_SQL,
    "holdout_cost": HOLDOUT_COST_SQL,
    "minimum_detectable_effect": MINIMUM_DETECTABLE_EFFECT_SQL,
    "experiment_sizing": EXPERIMENT_SIZING_SQL,
    "sizing_by_specialty": SIZING_BY_SPECIALTY_SQL,
    "exposure_dose_response": EXPOSURE_DOSE_RESPONSE_SQL,
    "payer_concentration": PAYER_CONCENTRATION_SQL,
    "claims_by_specialty_trend": SPECIALTY_TRENDS_SQL,
    "specialty_did": SPECIALTY_DID_SQL,
    "manufacturer_reach": MANUFACTURER_REACH_SQL,
    "reach_did": REACH_DID_SQL,
    "brand_design_study": BRAND_DESIGN_SQL,
    "reach_event_study": REACH_EVENT_STUDY_SQL,
}

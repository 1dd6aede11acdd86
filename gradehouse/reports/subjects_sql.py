"""The subject reports in DuckDB SQL."""

from gradehouse.plans.facts_sql import (
    MEAN_EXPR,
    MEAN_CENTS_EXPR,
    PASS_RATE_EXPR,
    FACTS_CTE,
    rounded_division_sql,
    school_year_sql,
    ratio_sql,
)

MONTHLY_SUBJECT_TREND_SQL = f"""
{FACTS_CTE}
SELECT id_matiere, annee, mois, count(*) AS nb_notes, {MEAN_EXPR} AS moyenne,
       {PASS_RATE_EXPR} AS taux_reussite_pct, CAST(sum(count(*)) OVER w AS BIGINT) AS running_notes,
       {rounded_division_sql("sum(sum(cents)) OVER w", "sum(count(*)) OVER w")} / 100 AS running_mean
FROM marked GROUP BY id_matiere, annee, mois
WINDOW w AS (PARTITION BY id_matiere ORDER BY annee, mois)
"""

EXAM_HOMEWORK_GAP_SQL = f"""
{FACTS_CTE}, kinds AS (
    SELECT id_matiere, lower(trim(type_evaluation, ' ')) AS kind, count(*) AS n,
           {MEAN_CENTS_EXPR} AS mean
    FROM marked GROUP BY 1, 2
)
SELECT id_matiere, coalesce(h.n, 0) AS homework_notes, coalesce(e.n, 0) AS exam_notes,
       h.mean / 100 AS homework_mean, e.mean / 100 AS exam_mean, (e.mean - h.mean) / 100 AS gap
FROM (SELECT * FROM kinds WHERE kind = 'devoir') h
FULL JOIN (SELECT * FROM kinds WHERE kind = 'examen') e USING (id_matiere)
"""

RESIT_OUTCOMES_SQL = f"""
{FACTS_CTE}, best AS (
    SELECT id_etudiant, id_matiere, {school_year_sql("date_evaluation")} AS school_year,
           lower(trim(type_evaluation, ' ')) AS kind, max(cents) AS cents
    FROM marked GROUP BY 1, 2, 3, 4
), counts AS (
    SELECT id_matiere, school_year, count(*) AS failed, count(r.cents) AS resat,
           count(*) FILTER (r.cents >= 1000) AS recovered, sum(r.cents - e.cents) AS gain
    FROM (SELECT * FROM best WHERE kind = 'examen' AND cents < 1000) e
    LEFT JOIN (SELECT * FROM best WHERE kind = 'rattrapage') r
        USING (id_etudiant, id_matiere, school_year)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (gain), {ratio_sql("100 * recovered", "resat", 2)} AS recovery_pct,
       {rounded_division_sql("gain", "resat")} / 100 AS mean_gain
FROM counts
"""

MARKING_DRIFT_SQL = f"""
{FACTS_CTE}, dated AS (SELECT *, {school_year_sql("date_evaluation")} AS school_year FROM marked),
samples AS (
    SELECT id_matiere, school_year, valeur, true AS present FROM dated
    UNION ALL SELECT id_matiere, school_year + 1, valeur, false FROM dated
), curves AS (
    SELECT id_matiere, school_year,
           count(*) FILTER (present) OVER whole AS n, count(*) FILTER (NOT present) OVER whole AS m,
           count(*) FILTER (present) OVER lower AS a, count(*) FILTER (NOT present) OVER lower AS b
    FROM samples
    WINDOW whole AS (PARTITION BY id_matiere, school_year),
           lower AS (PARTITION BY id_matiere, school_year ORDER BY valeur)
)
SELECT id_matiere, school_year, n AS nb_notes, m AS previous_notes,
       max(abs(a / n - b / m)) AS distance,
       distance >= 0.1 AND distance >= 1.95 * sqrt(1 / n + 1 / m) AS drifted
FROM curves WHERE n > 0 AND m > 0 GROUP BY 1, 2, 3, 4
"""

GRADE_DISTRIBUTION_SQL = f"""
{FACTS_CTE}, bands AS (
    SELECT id_matiere, CAST(if(valeur > 20, 21, greatest(floor(valeur), -1)) AS INT) AS band,
           count(*) AS nb_notes
    FROM marked GROUP BY 1, 2
)
SELECT *, {ratio_sql("100 * nb_notes", "sum(nb_notes) OVER whole", 2)} AS share_pct,
       {ratio_sql("100 * sum(nb_notes) OVER lower", "sum(nb_notes) OVER whole", 2)} AS cumulative_pct
FROM bands
WINDOW whole AS (PARTITION BY id_matiere), lower AS (PARTITION BY id_matiere ORDER BY band)
"""

SUBJECT_GRADE_QUARTILES_SQL = f"""
{FACTS_CTE}
SELECT id_matiere, count(*) AS nb_notes, quantile_cont(cents, 0.25) / 100 AS q1,
       quantile_cont(cents, 0.5) / 100 AS median, quantile_cont(cents, 0.75) / 100 AS q3,
       stddev_pop(cents) / 100 AS std_dev
FROM marked GROUP BY id_matiere
"""

GRADE_PERCENTILE_RANKS_SQL = f"""
{FACTS_CTE}
SELECT id_note AS id_fait, id_matiere, CAST(valeur AS DOUBLE) AS note,
       100 * cume_dist() OVER (PARTITION BY id_matiere ORDER BY valeur) AS percentile,
       coalesce(50 + 10 * (cents - avg(cents) OVER w) / nullif(stddev_pop(cents) OVER w, 0), 50)
           AS t_score
FROM marked WINDOW w AS (PARTITION BY id_matiere)
"""

TOP_STUDENTS_PER_SUBJECT_SQL = f"""
{FACTS_CTE}, results AS (
    SELECT id_matiere, id_etudiant, count(*) AS nb_notes, {MEAN_EXPR} AS moyenne
    FROM marked GROUP BY 1, 2
)
SELECT id_matiere, CAST(row_number() OVER best AS INT) AS place, id_etudiant, nb_notes, moyenne
FROM results
WINDOW best AS (PARTITION BY id_matiere ORDER BY moyenne DESC, nb_notes DESC, id_etudiant)
QUALIFY place <= 10
"""

SUBJECT_CORRELATIONS_SQL = f"""
{FACTS_CTE}, results AS (
    SELECT id_etudiant, id_matiere, {MEAN_CENTS_EXPR} AS mean FROM marked GROUP BY 1, 2
)
SELECT a.id_matiere AS subject_a, b.id_matiere AS subject_b, count(*) AS students,
       CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean)
            THEN corr(a.mean, b.mean) END AS correlation
FROM results a JOIN results b ON a.id_etudiant = b.id_etudiant AND a.id_matiere < b.id_matiere
GROUP BY 1, 2 HAVING count(*) >= 10
"""

"""DuckDB reference queries for the fact table, and helpers shared by the ``*_sql`` modules.

These modules implement each query as simply as possible. Tests compare Spark's output against them.
"""

# Requires a relation named "grades".
_FACTS_CTE_BODY = """
facts AS (
    SELECT g.*, CAST(g.valeur * 100.0 AS BIGINT) AS cents, m.libelle, m.coefficient,
           e.nom, e.prenom, e.date_naissance, e.sexe, c.id_classe, c.niveau, c.filiere,
           CAST(year(g.date_evaluation) AS INT) AS annee,
           CAST(month(g.date_evaluation) AS INT) AS mois,
           CAST(1 + month(g.date_evaluation) // 7 AS INT) AS semestre
    FROM grades g
    JOIN matiere m USING (id_matiere)
    JOIN etudiant e USING (id_etudiant)
    JOIN classe c USING (id_classe)
    WHERE g.date_evaluation IS NOT NULL AND g.type_evaluation IS NOT NULL
), marked AS (SELECT * FROM facts WHERE valeur IS NOT NULL)
"""


def build_facts_cte(grades_sql: str = "SELECT * FROM note") -> str:
    """Build a WITH clause defining ``grades``, ``facts`` and ``marked`` (facts with a value)."""
    return f"WITH grades AS ({grades_sql}), {_FACTS_CTE_BODY}"


def rounded_division_sql(numerator: str, denominator: str) -> str:
    """Return SQL for integer division, rounding half away from zero."""
    magnitude = (
        f"(2 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)"
    )
    return f"CAST(sign({numerator}) * ({magnitude}) AS BIGINT)"


def ratio_sql(numerator: str, denominator: str, places: int) -> str:
    """Return SQL for a ratio of counts, rounded half up to ``places`` decimal places."""
    return f"{rounded_division_sql(f'{numerator} * {10**places}', denominator)} / {10**places}"


def school_year_sql(date_expr: str) -> str:
    """Return SQL for the start year of a date's school year, which begins on 1 September."""
    return f"CAST(year({date_expr}) - 1 + month({date_expr}) // 9 AS INT)"


FACTS_CTE = build_facts_cte()
MEAN_CENTS_EXPR = rounded_division_sql("sum(cents)", "count(cents)")
MEAN_EXPR = f"{MEAN_CENTS_EXPR} / 100"
PASS_COUNT_EXPR = "count(*) FILTER (valeur >= 10)"
PASS_RATE_EXPR = ratio_sql(f"100 * {PASS_COUNT_EXPR}", "count(cents)", 2)

FACT_FIELDS = """
id_note AS id_fait, CAST(valeur AS DOUBLE) AS note, coefficient AS credit,
CAST(day_key AS INT) AS id_DimTemps_Fk, CAST(kind_key AS INT) AS id_DimTypeEvaluation_FK,
id_etudiant AS id_DimEtudiant_FK, id_matiere AS id_DimMatiere_FK, id_classe AS id_DimClasse_FK
"""

FACT_GRADES_SQL = f"""
{FACTS_CTE}, keys AS (
    SELECT id_note,
           dense_rank() OVER (ORDER BY date_evaluation NULLS LAST) AS day_key,
           dense_rank() OVER (ORDER BY type_evaluation NULLS LAST) AS kind_key
    FROM note
)
SELECT {FACT_FIELDS} FROM facts JOIN keys USING (id_note)
"""

DECIMAL_FACTS_SQL = f"""
SELECT * REPLACE (CAST(note AS DECIMAL(5, 2)) AS note) FROM ({FACT_GRADES_SQL})
"""

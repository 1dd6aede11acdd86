"""The six dimensions in DuckDB SQL."""

DIM_STUDENT_SQL = """
SELECT rank() OVER (ORDER BY id_etudiant) AS id_DimEtudiant, * EXCLUDE (id_classe) FROM etudiant
"""

DIM_TEACHER_SQL = """
SELECT id_professeur AS id_DimEnseignant, * RENAME (id_professeur AS id_enseignant) FROM professeur
"""

DIM_CLASS_SQL = "SELECT id_classe AS id_DimClasse, * FROM classe"

DIM_SUBJECT_SQL = """
SELECT id_matiere AS id_DimMatiere, * RENAME (coefficient AS credit) FROM matiere
"""

DIM_TIME_SQL = """
SELECT CAST(rank() OVER (ORDER BY date_evaluation NULLS LAST) AS INT) AS id_DimTemps,
       date_evaluation, CAST(year(date_evaluation) AS INT) AS annee,
       CAST(month(date_evaluation) AS INT) AS mois, coalesce(1 + mois // 7, 2) AS semestre
FROM note GROUP BY date_evaluation
"""

DIM_EVALUATION_TYPE_SQL = """
SELECT CAST(rank() OVER (ORDER BY type_evaluation NULLS LAST) AS INT) AS id_DimTypeEvaluation,
       type_evaluation
FROM note GROUP BY type_evaluation
"""

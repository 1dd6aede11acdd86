"""The teaching reports in DuckDB SQL."""

TEACHER_WORKLOAD_SQL = """
WITH links AS (
    SELECT DISTINCT id_professeur, id_matiere, coefficient
    FROM enseigner JOIN professeur USING (id_professeur) JOIN matiere USING (id_matiere)
), shares AS (
    SELECT *, count(*) OVER (PARTITION BY id_matiere) AS teachers,
           (SELECT count(DISTINCT id_classe) FROM concerner c WHERE c.id_matiere = l.id_matiere)
               AS classes,
           (SELECT count(*) FROM note n WHERE n.id_matiere = l.id_matiere) AS grades
    FROM links l
)
SELECT id_professeur, count(id_matiere) AS nb_matieres,
       CAST(coalesce(sum(coefficient), 0) AS BIGINT) AS credits,
       coalesce(sum(classes / teachers), 0) AS class_load,
       coalesce(sum(grades / teachers), 0) AS marking_load
FROM professeur LEFT JOIN shares USING (id_professeur) GROUP BY id_professeur
"""

CURRICULUM_GAPS_SQL = """
SELECT id_etudiant, id_matiere, id_classe, count(id_note) AS blank_rows
FROM etudiant
JOIN (SELECT DISTINCT * FROM concerner WHERE id_matiere IS NOT NULL) USING (id_classe)
LEFT JOIN note USING (id_etudiant, id_matiere)
GROUP BY 1, 2, 3 HAVING count(valeur) = 0
"""

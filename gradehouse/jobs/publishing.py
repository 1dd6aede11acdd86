"""Jobs that publish data for other systems: collections of JSON documents and flat exports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.dates import calendar_parts
from gradehouse.functions.grades import PASS_MARK, mean_grade, grade_total_aggs
from gradehouse.jobs.incremental import upsert_with_outcome
from gradehouse.jobs.loading import LoadReport, observe_load_metrics, reload_table
from gradehouse.jobs.refresh import OUTPUT_TABLES
from gradehouse.operators.joins import lookup
from gradehouse.operators.sizes import estimate_partition_count
from gradehouse.operators.staging import create_small_df, stage
from gradehouse.plans.facts import join_to_grades, fact_table
from gradehouse.plans.feeds import get_latest_student_documents
from gradehouse.plans.gradebook import SourceGradebook
from gradehouse.plans.quality import REPORTS_TABLE
from gradehouse.sinks.document_store import (
    BATCH_SIZE,
    DocumentStore,
    FolderStore,
    replace_collection,
)
from gradehouse.sinks.warehouse import (
    Target,
    Warehouse,
    open_collections,
    open_warehouse,
)
from gradehouse.sources.schemas import STUDENT_DETAIL_COLUMNS
from gradehouse.sources.school import Source, open_school

FACT_DOCUMENTS = "documents_faits"
GRADE_DOCUMENTS = "documents_notes"
STUDENT_DOCUMENTS = "documents_etudiants"
TRANSCRIPTS = "releves"
WIDE_EXPORT = "export_notes"

STUDENTS_WITH_CLASS = """
SELECT id_etudiant, nom, prenom, CAST(date_naissance AS CHAR(10)) AS date_naissance,
       etudiant.id_classe, niveau, filiere
FROM etudiant LEFT JOIN classe ON classe.id_classe = etudiant.id_classe
"""


def table_migration(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    query: str = STUDENTS_WITH_CLASS,
    collection: str = "etudiants_et_classes",
    split_by: str | None = None,
) -> DataFrame:
    """Reload a collection with the result of a source query, one document per row.

    File sources run the query as Spark SQL. For databases it is pushed down, and the result is read
    in parallel, range-partitioned on ``split_by`` or else the highest-cardinality column. The
    default query lists the students with the level and track of their class. Fields with nulls are
    logged as warnings; ``migrate_to_store`` returns that report instead of the documents.
    """
    warehouse = open_collections(spark, target)
    reload_table(
        warehouse, collection, open_school(spark, source).extract(query, split_by)
    )
    return warehouse.read(collection)


def migrate_to_store(
    spark: SparkSession,
    source: Source,
    query: str,
    store: DocumentStore,
    collection: str,
    split_by: str | None = None,
) -> DataFrame:
    """Overwrite a document store collection with a query result, written from the executors.

    Returns one row per query column: its ``null_count`` and ``null_pct``, the ``extracted`` row
    count, and the ``stored`` and ``stored_nulls`` counts reported by the store after the write.
    Fields with nulls are also logged as warnings, and never block the migration.
    """
    df, observation = observe_load_metrics(
        open_school(spark, source).extract(query, split_by)
    )
    replace_collection(store, collection, stage(df), key=None)
    store_stats = store.census(collection, df.columns)
    report = LoadReport(
        collection,
        observation.get["rows"],
        store_stats.documents,
        observation.get["nulls"],
    ).logged()
    null_stats = dict.fromkeys(df.columns, (0, 0.0 if report.extracted else None))
    null_stats |= {
        entry.field: (entry.null_count, entry.null_pct) for entry in report.nulls
    }
    return create_small_df(
        spark,
        [
            (
                name,
                *null_stats[name],
                report.extracted,
                report.stored,
                store_stats.nulls[name],
            )
            for name in null_stats
        ],
        "field string, null_count bigint, null_pct double, "
        "extracted bigint, stored bigint, stored_nulls bigint",
    )


def mirror_warehouse(
    warehouse: Warehouse, store: DocumentStore, tables: Iterable[str] = OUTPUT_TABLES
) -> DataFrame:
    """Copy warehouse tables to document store collections of the same names.

    Each collection is overwritten, except for quality reports, which are upserted to preserve
    reports that exist only in the store. Returns each collection's document count after the write.
    """
    document_counts = []
    for table in filter(warehouse.__contains__, tables):
        df = warehouse.read(table)
        if table == REPORTS_TABLE:
            store.upsert(table, df, df.columns[0])
        else:
            replace_collection(store, table, df, df.columns[0])
        document_counts.append((table, store.census(table).documents))
    return create_small_df(
        warehouse.spark, document_counts, "collection string, documents bigint"
    )


def collection_scan(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pass_mark: float = PASS_MARK,
) -> DataFrame:
    """Publish the facts as JSON documents, then read back those with a passing grade.

    The documents go to a separate collection, so the warehouse's fact table is not modified.
    """
    warehouse = open_collections(spark, target)
    warehouse.replace(
        FACT_DOCUMENTS, fact_table(open_school(spark, source), by_student=True)
    )
    schema = (
        "id_fait bigint, note double, credit int, id_DimEtudiant_FK string, "
        "id_DimMatiere_FK bigint, id_DimClasse_FK bigint"
    )
    return warehouse.read(FACT_DOCUMENTS, schema).where(F.col("note") >= pass_mark)


def document_batch_write(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write all grades to a collection in batches, and report the written and stored counts."""
    warehouse = open_collections(spark, target)
    grades = open_school(spark, source)["note"]
    store = FolderStore(warehouse)
    write_stats = replace_collection(
        store, GRADE_DOCUMENTS, grades, "id_note", batch_size
    )

    # Read as a variant to distinguish an explicit null from a missing field.
    documents = warehouse.read(GRADE_DOCUMENTS, "id_note bigint, valeur variant")
    null_flags = documents.select(
        "id_note", F.is_variant_null("valeur").alias("is_null")
    )
    # Ids are nearly unique, so repartition by id first to limit each task's distinct-count state.
    return null_flags.repartition(estimate_partition_count(grades), "id_note").agg(
        F.lit(write_stats.documents).cast("long").alias("written"),
        F.count("*").alias("stored"),
        F.count_distinct("id_note").alias("distinct_ids"),
        F.count_if("is_null").alias("null_values"),
        F.lit(write_stats.largest_batch).alias("largest_batch"),
    )


def document_upsert(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Upsert whole student documents from the feed, leaving other students unchanged.

    The collection is seeded from the student table. Fields missing from an incoming document are
    set to null.
    """
    school = open_school(spark, source)
    warehouse = open_collections(spark, target)
    if STUDENT_DOCUMENTS not in warehouse:
        detail_columns = (F.col(name).cast("string") for name in STUDENT_DETAIL_COLUMNS)
        warehouse.replace(
            STUDENT_DOCUMENTS, school["etudiant"].select("id_etudiant", *detail_columns)
        )
    incoming = stage(get_latest_student_documents(school))
    return upsert_with_outcome(warehouse, STUDENT_DOCUMENTS, incoming, "id_etudiant")


def student_transcripts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish one nested document per student, with an entry for each subject they were graded in.

    A transcript has at most one entry per catalogue subject, regardless of the number of grades.
    """
    school = open_school(spark, source)
    warehouse = open_collections(spark, target)
    measures = [*grade_total_aggs(), F.count_if(F.isnull("note")).alias("nb_missing")]
    results = SourceGradebook(school).per_student(
        measures, ["id_matiere"], unmarked=True
    )
    labels = school["matiere"].select("id_matiere", "libelle")
    results = lookup(
        results, labels, "id_matiere", spread_by="id_etudiant", probe=school["note"]
    )
    mean = mean_grade().cast("decimal(5,2)").alias("moyenne")
    entry = F.struct("id_matiere", "libelle", "nb_notes", "nb_missing", mean)
    student_entries = results.groupBy("id_etudiant").agg(
        F.sort_array(F.collect_list(entry)).alias("lines")
    )

    subjects = F.coalesce("lines", F.array()).alias("subjects")
    transcripts = school["etudiant"].join(student_entries, "id_etudiant", "left")
    warehouse.replace(
        TRANSCRIPTS,
        transcripts.select("id_etudiant", "nom", "prenom", "id_classe", subjects),
    )
    return warehouse.read(TRANSCRIPTS)


def grades_wide_export(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Export the facts and their five dimensions as one denormalized table for dashboards."""
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    facts = SourceGradebook(school).facts("nom", "prenom", "sexe", "niveau", "filiere")
    facts = join_to_grades(
        school, facts, school["matiere"].select("id_matiere", "libelle"), "id_matiere"
    )
    wide_df = facts.withColumns(calendar_parts(F.col("date_evaluation"))).select(
        F.col("id_note").alias("id_fait"),
        *(
            "note",
            "credit",
            "date_evaluation",
            "annee",
            "mois",
            "semestre",
            "type_evaluation",
        ),
        *("id_etudiant", "nom", "prenom", "sexe", "id_matiere", "libelle"),
        *("id_classe", "niveau", "filiere"),
    )
    warehouse.replace(WIDE_EXPORT, wide_df)
    return warehouse.read(WIDE_EXPORT)

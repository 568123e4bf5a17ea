"""Entity resolution for school names and registrations in a manually entered roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.functions.text import email_key, school_key, telephone_key
from meritflow.operators.components import connected_components
from meritflow.operators.joins import lookup_join
from meritflow.operators.spelling import find_best_fuzzy_matches
from meritflow.storage.scratch import materialize


def school_name_variants(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Suggest a canonical spelling for each school name: the most frequent within edit distance 2.

    A name that is the most frequent among its matches maps to itself. Suggestions are not resolved
    transitively.
    """
    name_counts = (
        Exam.open(spark, source)
        .roster.groupBy("school")
        .agg(F.expr("count(1) AS students"))
        .groupBy(school_key("school").alias("text"))
        .agg(F.expr("sum(students) AS weight"))
    )
    return find_best_fuzzy_matches(name_counts).toDF(
        "school_key", "candidates", "suggested_key", "distance"
    )


def linked_registrations(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Group registrations that are transitively linked by a shared email or phone number.

    Useful for detecting duplicate registrations and avoiding duplicate mailings. Placeholders such
    as ``none`` are ignored. Each group's ID is its lowest index number.
    """
    students = Exam.open(spark, source).roster
    # Email keys contain an @ and phone keys contain only digits, so the two cannot collide.
    contact_keys = F.array(email_key("email"), telephone_key("telephone"))
    contacts = students.select(
        "index_no", F.explode(contact_keys).alias("contact")
    ).dropna()
    shared_contacts = materialize(
        contacts.groupBy("contact")
        .agg(F.expr("min(index_no) AS first_holder"), F.expr("count(1) AS holders"))
        .filter("holders > 1")
    )
    # Edges to each contact's lowest index number give the same components as all-pairs edges.
    edges = lookup_join(contacts, shared_contacts, ["contact"]).selectExpr(
        "first_holder a", "index_no b"
    )
    components = materialize(connected_components(edges))
    groups = components.groupBy("component").agg(
        F.expr("min(node) AS group_id"), F.expr("count(1) AS group_size")
    )
    node_groups = lookup_join(components, materialize(groups), ["component"])
    student_groups = node_groups.withColumnRenamed("node", "index_no")
    return students.join(student_groups, "index_no", "left").selectExpr(
        "index_no",
        "coalesce(group_id, index_no) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )

"""Care networks: connected components of the graph of active doctor-institution links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from rxmart.mart import Mart
from rxmart.operators.graph import connected_components
from rxmart.operators.lookups import skew_join
from rxmart.plans.institutions import INSTITUTION_KEY, active_links
from rxmart.storage.scratch import ScratchFolder, materialize


def find_care_networks(mart: Mart) -> DataFrame:
    """Return each linked doctor's network, identified by its lowest doctor id, and its size.

    Doctors are connected to the lowest doctor id in their institution rather than to each other,
    so an institution adds one edge per doctor instead of one per pair.
    """
    # Facility codes are free text and could collide with the fallback key of a unit with no code.
    fallback_unit_id = when(isnull("facility_code"), col("unit_id")).alias("lone_unit")
    institution_key = struct("facility_code", fallback_unit_id).alias(INSTITUTION_KEY)
    with ScratchFolder(mart.spark, "networks") as scratch:
        links = scratch.save(active_links(mart).select("doctor_id", institution_key))
        anchors = scratch.save(
            links.groupBy(INSTITUTION_KEY).agg(F.min("doctor_id").alias("anchor"))
        )
        edges = skew_join(links, anchors).select("doctor_id", "anchor")
        components = connected_components(edges, scratch).toDF("doctor_id", "component")
        institution_counts = anchors.groupBy(col("anchor").alias("doctor_id")).count()
        members = materialize(
            links.select("doctor_id")
            .distinct()
            .join(components, "doctor_id", "left")
            .join(institution_counts, "doctor_id", "left")
            .withColumn("component", coalesce("component", "doctor_id")),
            "network-members",
        )
    sizes = members.groupBy("component").agg(
        F.min("doctor_id").alias("network_id"),
        count("*").alias("doctors"),
        F.sum("count").alias("institutions"),
    )
    return skew_join(members, sizes).drop("component", "count")

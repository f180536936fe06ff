"""The whole in-degree job, as a user runs it over an edge-list text.

Steps: parse the lines, count edges per target and write that degree table
as ``node<TAB>degree`` text; read it back (skipping blank, short and
non-integer lines), count targets per degree, write the distribution in
ascending degree, write a one-row summary, and report the lowest degrees and
the most-linked nodes.

The degree table on disk is the job's lineage cut: a lost executor after it
is written costs a re-read, not a re-scan of the raw edges. The raw edges
are scanned once and shuffled only as partial counts (one row per task and
target), never edge by edge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import degrees as deg
from tessera.sources import edge_text
from tessera.sources.run_files import read_distribution_text


@dataclass
class DegreeJobResult:
    distribution: DataFrame
    summary: DataFrame
    lowest: DataFrame
    top: DataFrame
    out_dir: str


def run_degree_job(spark: SparkSession, lines: DataFrame, out_dir: str, line_col: str = "line",
                   comment_rule: str = edge_text.TRIMMED, style: str = "tab") -> DegreeJobResult:
    """Run the in-degree job over ``lines`` and write under ``out_dir``.

    Writes ``degrees/`` (node<TAB>degree), ``distribution/`` (ascending
    degree, replacing earlier output), ``summary/`` (one JSON row with
    edges, nodes and entries) and ``report/`` (the 10 lowest degrees and the
    5 most-linked nodes as JSON rows). Returns the distribution read back
    from its written files.
    """
    edges = edge_text.parse_edge_lines(lines, line_col, comment_rule)
    edge_text.write_degrees(deg.in_degrees(edges), f"{out_dir}/degrees")

    degrees = edge_text.read_degrees(spark, f"{out_dir}/degrees")
    edge_text.write_distribution(deg.degree_distribution(degrees), f"{out_dir}/distribution", style)

    dist = read_distribution_text(spark, f"{out_dir}/distribution")
    summary = deg.graph_counts(dist)
    edge_text.write_run_summary(summary, f"{out_dir}/summary")
    # The report: the 10 lowest degrees and the 5 most-linked nodes.
    deg.lowest_degrees(dist, 10).coalesce(1).write.mode("overwrite").json(f"{out_dir}/report/lowest_degrees")
    deg.top_nodes(degrees, 5).coalesce(1).write.mode("overwrite").json(f"{out_dir}/report/top_nodes")
    return DegreeJobResult(
        distribution=deg.sort_distribution(dist),
        summary=spark.read.schema("edges long, nodes long, entries long").json(f"{out_dir}/summary"),
        lowest=spark.read.schema("in_degree long, node_count long").json(f"{out_dir}/report/lowest_degrees")
        .orderBy("in_degree"),
        top=spark.read.schema("node string, in_degree long").json(f"{out_dir}/report/top_nodes")
        .orderBy(F.col("in_degree").desc(), "node"),
        out_dir=out_dir,
    )

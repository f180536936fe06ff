"""The property-graph store: a vertex table and a relationship table.

Vertices are ``(id, label, name, city, dob, age, location, join_date)``;
relationships are ``(edge_id, src, dst, type)``. Both are Parquet folders
under one root. Rewrites that derive from the current tables materialise
their rows with a reliable checkpoint before replacing the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph

VERTEX_SCHEMA = ("id bigint, label string, name string, city string, dob date, age int, location string, "
                 "join_date date")
EDGE_SCHEMA = "edge_id bigint, src bigint, dst bigint, type string"


def as_vertices(rows: DataFrame) -> DataFrame:
    """Vertex rows with every property column (absent ones null)."""
    cols = [(F.col(n) if n in rows.columns else F.lit(None)).cast(t).alias(n)
            for n, t in (f.split(" ") for f in VERTEX_SCHEMA.split(", "))]
    return rows.select(*cols)


class GraphStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def vertex_path(self) -> str:
        return f"{self.root}/vertices"

    @property
    def edge_path(self) -> str:
        return f"{self.root}/edges"

    def vertices(self) -> DataFrame:
        return self.spark.read.schema(VERTEX_SCHEMA).parquet(self.vertex_path)

    def edges(self) -> DataFrame:
        return self.spark.read.schema(EDGE_SCHEMA).parquet(self.edge_path)

    def clear(self) -> None:
        """Remove every vertex and relationship (both tables left empty)."""
        self.spark.createDataFrame([], VERTEX_SCHEMA).write.mode("overwrite").parquet(self.vertex_path)
        self.spark.createDataFrame([], EDGE_SCHEMA).write.mode("overwrite").parquet(self.edge_path)

    def load(self, vertex_rows: DataFrame, edge_rows: DataFrame) -> None:
        """Clear the graph, then load vertices and the relationships whose
        two ends are loaded vertices."""
        self.clear()
        vertices = as_vertices(vertex_rows)
        vertices.write.mode("overwrite").parquet(self.vertex_path)
        graph.loaded_edges(self.vertices(), edge_rows).write.mode("overwrite").parquet(self.edge_path)

    def detach_delete(self, label: str) -> None:
        """Remove vertices of ``label`` and every relationship touching them."""
        kept_v, kept_e = graph.detach_delete(self.vertices(), self.edges(), label)
        kept_v = kept_v.checkpoint(eager=True)
        kept_e = kept_e.checkpoint(eager=True)
        kept_v.write.mode("overwrite").parquet(self.vertex_path)
        kept_e.write.mode("overwrite").parquet(self.edge_path)

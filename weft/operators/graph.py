"""Property graphs as two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Edges are directed; parallel edges and self-loops are allowed and counted.
Every operation here is a join or an aggregation that Spark plans itself:
degree counts use partial aggregation, and joins from edges onto vertices
rely on adaptive execution to split hot vertices (a celebrity account, a
call-centre trunk) and to broadcast the vertex side only when its measured
size allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    # ---- construction -------------------------------------------------
    @staticmethod
    def from_tables(vertices: DataFrame, edges: DataFrame, id_col: str = "id",
                    src: str = "src", dst: str = "dst") -> "Graph":
        """Graph from a vertex table and an edge table.

        A vertex id listed more than once keeps its smallest attribute tuple
        (fields in column order, nulls first, strings by code point).  Edge
        endpoints missing from the vertex table become vertices whose
        attributes are all null.  Edges are kept unchanged.
        """
        attrs = [c for c in vertices.columns if c != id_col]
        if vertices.schema[id_col].nullable:
            vertices = vertices.filter(F.col(id_col).isNotNull())
        if attrs:
            best = F.min(F.struct(*[F.col(c) for c in attrs])).alias("_best")
            unique = vertices.groupBy(F.col(id_col).alias("id")).agg(best).select(
                "id", *[F.col(f"_best.{c}").alias(c) for c in attrs]
            )
        else:
            unique = vertices.select(F.col(id_col).alias("id")).distinct()
        renamed = edges.withColumnRenamed(src, "src").withColumnRenamed(dst, "dst")
        endpoints = endpoint_ids(renamed)
        missing = endpoints.join(unique.select("id"), "id", "left_anti")
        for c in attrs:
            missing = missing.withColumn(c, F.lit(None).cast(vertices.schema[c].dataType))
        return Graph(unique.unionByName(missing), renamed)

    @staticmethod
    def from_edges(edges: DataFrame, default=0, attr: str = "attr", src: str = "src",
                   dst: str = "dst") -> "Graph":
        """Graph whose vertices are the edge endpoints, each with ``default``."""
        renamed = edges.withColumnRenamed(src, "src").withColumnRenamed(dst, "dst")
        vertices = endpoint_ids(renamed).withColumn(attr, F.lit(default))
        return Graph(vertices, renamed)

    # ---- degrees ------------------------------------------------------
    def in_degrees(self) -> DataFrame:
        """``(id, in_degree)`` for vertices with at least one incoming edge."""
        return self.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))

    def out_degrees(self) -> DataFrame:
        """``(id, out_degree)`` for vertices with at least one outgoing edge."""
        return self.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))

    def degrees(self) -> DataFrame:
        """``(id, in_degree, out_degree)`` for vertices on at least one edge.

        One pass over the edges: each edge is split into its two endpoint
        roles and counted in a single aggregation.
        """
        roles = self.edges.select(
            F.explode(F.array(
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )).alias("r")
        )
        return roles.groupBy(F.col("r.id").alias("id")).agg(
            F.sum("r.i").cast("bigint").alias("in_degree"),
            F.sum("r.o").cast("bigint").alias("out_degree"),
        )

    def degree_profile(self) -> DataFrame:
        """Every vertex with zero-filled ``in_degree`` and ``out_degree``."""
        return self.vertices.join(self.degrees(), "id", "left").select(
            *self.vertices.columns,
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        )

    # ---- views --------------------------------------------------------
    def triplets(self, attrs: list[str] | None = None) -> DataFrame:
        """Each edge with ``src_<attr>`` and ``dst_<attr>`` endpoint attributes."""
        names = attrs if attrs is not None else [c for c in self.vertices.columns if c != "id"]
        src_side = self.vertices.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in names])
        dst_side = self.vertices.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in names])
        return self.edges.join(src_side, "src", "left").join(dst_side, "dst", "left")

    def subgraph(self, vertex_pred: Column | None = None, edge_pred: Column | None = None) -> "Graph":
        """Vertices passing ``vertex_pred``; edges passing ``edge_pred`` whose
        endpoints both pass."""
        vertices = self.vertices.filter(vertex_pred) if vertex_pred is not None else self.vertices
        edges = self.edges.filter(edge_pred) if edge_pred is not None else self.edges
        kept = vertices.select("id")
        edges = (
            edges.join(kept.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(kept.withColumnRenamed("id", "dst"), "dst", "left_semi")
        )
        return Graph(vertices, edges)

    def outer_join_vertices(self, table: DataFrame, default: dict[str, object] | None = None) -> DataFrame:
        """Every vertex with the columns of ``table`` (keyed by ``id``);
        unmatched vertices get null, or ``default[column]`` when given."""
        joined = self.vertices.join(table, "id", "left")
        for column, value in (default or {}).items():
            joined = joined.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
        return joined

    def aggregate_messages(self, message: dict[str, Column], merge: dict[str, Column],
                           sender_attrs: list[str] | None = None, to: str = "dst") -> DataFrame:
        """Send values along edges and combine them per receiving vertex.

        ``message`` maps names to expressions over ``src_<attr>`` /
        ``dst_<attr>`` and edge columns; ``merge`` maps output names to
        aggregate expressions over those message names.  Only the endpoint
        attributes that messages read are joined in.  Vertices that receive
        nothing are absent.
        """
        names = sender_attrs if sender_attrs is not None else []
        sender = "src" if to == "dst" else "dst"
        side = self.vertices.select(F.col("id").alias(sender), *[F.col(c).alias(f"{sender}_{c}") for c in names])
        edges = self.edges.join(side, sender, "left") if names else self.edges
        sent = edges.select(F.col(to).alias("id"), *[expr.alias(name) for name, expr in message.items()])
        return sent.groupBy("id").agg(*[expr.alias(name) for name, expr in merge.items()])


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids that occur as ``src`` or ``dst``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()

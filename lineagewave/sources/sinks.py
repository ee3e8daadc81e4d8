"""Graph sinks: Parquet vertex/edge tables and GEXF documents.

GEXF is written as a distributed text job: every vertex and every edge
becomes one XML element on its own line, computed row by row on the
executors; a header and a footer row bracket them, and a sort on
``(section, hash)`` lays the lines out so that the part files, taken in
name order, concatenate to one well-formed document. The sort spreads
vertices and edges evenly over the parts by hash, so no task holds the whole
graph. Reading back parses each line as XML with a fixed string schema, so
ids survive exactly (escaped characters, trailing spaces, non-ASCII text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GEXF_NAMESPACE = "http://www.gexf.net/1.2draft"

GEXF_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    f'<gexf xmlns="{GEXF_NAMESPACE}" version="1.2">\n'
    '  <graph mode="static" defaultedgetype="directed">\n'
    "    <nodes>"
)
GEXF_MIDDLE = "    </nodes>\n    <edges>"
GEXF_FOOTER = "    </edges>\n  </graph>\n</gexf>"

# XML attribute escapes, applied in this order ('&' first). Tab, newline and
# carriage return are written as character references so that attribute
# value normalisation does not turn them into spaces.
XML_ATTRIBUTE_ESCAPES = [
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&apos;"),
    ("\t", "&#9;"),
    ("\n", "&#10;"),
    ("\r", "&#13;"),
]


def xml_attr(col: Column) -> Column:
    """Escape a string column for use inside a double-quoted XML attribute."""
    out = col.cast("string")
    for raw, ref in XML_ATTRIBUTE_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(ref))
    return out


def gexf_lines(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """The lines of a GEXF 1.2 document as ``(section, key, value)`` rows."""
    spark = vertices.sparkSession
    node = vertices.select(
        F.lit(1).alias("section"),
        F.xxhash64(F.col("id")).alias("key"),
        F.concat(
            F.lit('      <node id="'), xml_attr(F.col("id")), F.lit('" label="'), xml_attr(F.col("id")), F.lit('"/>')
        ).alias("value"),
    )
    edge = edges.select(
        F.lit(3).alias("section"),
        F.xxhash64(F.col("src"), F.col("dst")).alias("key"),
        F.concat(
            F.lit('      <edge id="'),
            # src and dst identify a simple-graph edge; prefixing the length of
            # src makes "<len>:<src>-><dst>" a unique edge id even when ids
            # themselves contain "->".
            xml_attr(
                F.concat(
                    F.length(F.col("src").cast("string")).cast("string"),
                    F.lit(":"),
                    F.col("src").cast("string"),
                    F.lit("->"),
                    F.col("dst").cast("string"),
                )
            ),
            F.lit('" source="'),
            xml_attr(F.col("src")),
            F.lit('" target="'),
            xml_attr(F.col("dst")),
            F.lit('"/>'),
        ).alias("value"),
    )
    frame = spark.createDataFrame(
        [(0, 0, GEXF_HEADER), (2, 0, GEXF_MIDDLE), (4, 0, GEXF_FOOTER)], "section int, key bigint, value string"
    )
    return frame.unionByName(node).unionByName(edge)


def write_gexf(vertices: DataFrame, edges: DataFrame, out_dir: str) -> str:
    """Write ``vertices`` (``id``) and ``edges`` (``src``, ``dst``) as GEXF text parts.

    The part files under ``out_dir``, read in name order, form one UTF-8 GEXF
    1.2 document of a directed static graph. Returns ``out_dir``.
    """
    lines = gexf_lines(vertices, edges)
    lines.orderBy("section", "key").select("value").write.mode("errorifexists").text(out_dir)
    return out_dir


def read_gexf(spark: SparkSession, path: str) -> DataFrame:
    """Parse a document of :func:`write_gexf` back into ``(kind, src, dst)`` rows.

    A part of the document is no XML document of its own, but every element is,
    and stands on a line of its own. So lines are parsed, in any number of tasks.
    """
    opts = {"ignoreSurroundingSpaces": "false", "attributePrefix": "_", "mode": "FAILFAST"}
    line, kind = F.ltrim("value"), F.col("kind")
    elements = spark.read.text(path).withColumn("kind", F.when(line.startswith("<node "), "node").when(line.startswith("<edge "), "edge"))
    parsed = elements.where(kind.isNotNull()).select(kind, F.from_xml("value", "_id string, _source string, _target string", opts).alias("e"))
    return parsed.select(kind, F.when(kind == "node", F.col("e._id")).otherwise(F.col("e._source")).alias("src"), F.col("e._target").alias("dst"))


def write_graph_parquet(vertices: DataFrame, edges: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write vertex and edge tables under ``out_dir``; return both read back."""
    spark = vertices.sparkSession
    vpath, epath = f"{out_dir.rstrip('/')}/vertices", f"{out_dir.rstrip('/')}/edges"
    vertices.select("id").write.mode("errorifexists").parquet(vpath)
    edges.select("src", "dst").write.mode("errorifexists").parquet(epath)
    return spark.read.parquet(vpath), spark.read.parquet(epath)


#: Characters that XML can't hold in any form.
NOT_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def write_svg(shapes: DataFrame, out_dir: str) -> str:
    """Write circles and lines (see :func:`~lineagewave.plans.notebook_graph.drawing`) as one SVG document.

    The part files, read in name order, form the document. Lines come first, so
    that circles lie on top. Pointing at a circle shows its vertex. Characters
    that XML can't hold are shown as U+FFFD. Returns ``out_dir``.
    """
    size = shapes.agg(F.coalesce(F.max("x1"), F.lit(0.0)), F.coalesce(F.max("y1"), F.lit(0.0))).first()
    header = (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 {size[0] + 40} {size[1] + 40}">\n'
        "<style>line { stroke: #999 } circle { fill: #37b; stroke: #fff }</style>"
    )

    def element(name: str, attributes: dict[str, str], end: Column) -> Column:
        pairs = [part for a, c in attributes.items() for part in (F.lit(f' {a}="'), F.col(c).cast("string"), F.lit('"'))]
        return F.concat(F.lit(f"<{name}"), *pairs, end)

    title = xml_attr(F.regexp_replace("src", NOT_IN_XML, "\uFFFD"))
    circle = element("circle", {"cx": "x1", "cy": "y1", "r": "radius"}, F.concat(F.lit("><title>"), title, F.lit("</title></circle>")))
    line = element("line", {"x1": "x1", "y1": "y1", "x2": "x2", "y2": "y2"}, F.lit("/>"))
    is_node = F.col("kind") == "node"
    drawn = shapes.select(
        F.when(is_node, 2).otherwise(1).alias("section"), F.xxhash64("src", "dst").alias("key"), F.when(is_node, circle).otherwise(line).alias("value")
    )
    frame = shapes.sparkSession.createDataFrame([(0, 0, header), (3, 0, "</svg>")], "section int, key bigint, value string")
    frame.unionByName(drawn).orderBy("section", "key").select("value").write.mode("errorifexists").text(out_dir)
    return out_dir

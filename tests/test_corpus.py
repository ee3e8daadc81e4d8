"""End to end on a generated notebook corpus whose dependencies are known.

One notebook per part key, with text made up for the test: widgets, a
variable setting, assignments (one repeated), FROM, JOIN and spark.table
references written with {cat}, ${var.cat} and literal names, a comment that
opens a block, a missing table, and every tenth notebook reading a parquet
path. Notebook k reads the tables of keys k/2, k/3, k/6 and k/8 (rounded
down), so its dependencies are known exactly.
"""

import os

from pyspark.sql import functions as F

from lineagewave.operators import graph, lineage, reach

CORPUS_SQL = """
WITH named AS (
  SELECT p_partkey AS k,
         CASE WHEN p_partkey < 16 THEN 'stg_sales' ELSE 'sales' END || '.t' || p_partkey AS t
  FROM part
)
SELECT '/ws/' || replace(n.t, '.', '/') AS path,
       concat_ws(chr(10),
         'dbutils.widgets.text("env", "dev")',
         'dbutils.widgets.text("cat", "lake_{env}")',
         'spark.conf.set("var.root", f' || chr(39) || '{base}/raw' || chr(39) || ')',
         'mount = "/mnt"',
         'base = f' || chr(39) || '{mount}/{env}' || chr(39),
         'mount = "/ignored"',
         'unused = "x"',
         'from pyspark.sql import functions',
         '# COMMAND ----------',
         'SELECT * FROM {cat}.' || a.t || ' x',
         'JOIN ' || chr(36) || '{var.cat}.' || b.t || ' y USING (id)',
         'UNION ALL SELECT * FROM {cat}.' || a.t,
         '-- next statement',
         'select * from lake_dev.' || c.t || ';',
         '# COMMAND ----------',
         'df = spark.table(f"{cat}.' || d.t || '")',
         'SELECT * FROM lake_dev.sales.missing',
         CASE WHEN n.k % 10 = 0 THEN 'SELECT * FROM parquet.`{var.root}/p' || (n.k % 7) || '`' END
       ) AS source
FROM named n
JOIN named a ON a.k = floor(n.k / 2)
JOIN named b ON b.k = floor(n.k / 3)
JOIN named c ON c.k = floor(n.k / 6)
JOIN named d ON d.k = floor(n.k / 8)
"""

CATALOG_SQL = """
SELECT 'lake_dev' AS table_catalog,
       CASE WHEN p_partkey < 16 THEN 'stg_sales' ELSE 'sales' END AS table_schema,
       't' || p_partkey AS table_name
FROM part
"""


def test_generated_corpus(spark, tables_root):
    spark.read.parquet(os.path.join(tables_root, "sf0.001", "part.parquet")).createOrReplaceTempView("part")
    notebooks = spark.sql(CORPUS_SQL)
    catalog = spark.sql(CATALOG_SQL)
    rules = spark.createDataFrame(
        [(1, "stg_sales", "lake_dev.stg_sales."), (2, "sales", "lake_dev.sales.")], "priority int, needle string, prefix string"
    )
    assert notebooks.count() == 200
    deps = lineage.dependency_edges(notebooks, catalog, rules)
    assert deps.count() == 802
    vertices, edges = graph.build_graph(graph.drop_self_edges(deps))
    assert (vertices.count(), edges.count()) == (207, 801)
    assert reach.transitive_reduction(edges).count() == 408
    paths = deps.where(F.col("src").startswith("parquet.")).select("src").distinct().collect()
    assert {r["src"] for r in paths} <= {f"parquet.`/mnt/dev/raw/p{i}`" for i in range(7)}

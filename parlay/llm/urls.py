"""URL filtering: host and path rules, then a character language-model ratio.

A rule such as ``example.com/en/`` fits its host and all subdomains, for paths that start with the
rule's. The longest rule that fits decides. All other URLs are judged by two character models, one
learned from the URLs that rules allow and one from those that rules block. The models are
variable-order: a symbol's probability after two symbols is smoothed with that after one, and this
with its overall frequency, by how often and how variously each context went on (Witten-Bell). The
score is the mean log-likelihood difference per character. The threshold lies between the mean
scores of both groups, nearer to the group that varies less.

Symbols are classes of characters (``SYMBOLS``), so a model has a fixed number of cells whatever
the number of URLs, and both models fit into one array that every task can index.

Defined results: a null URL, or one without ``://``, has an empty host and path; an empty URL has
score 0; where rules allow nothing or block nothing, the threshold is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlay.session import checkpointed

#: Padding before the first symbol, letters, 0 for any digit, URL punctuation, ~ for all else.
SYMBOLS = " abcdefghijklmnopqrstuvwxyz0/.-_%~"
WIDTH = len(SYMBOLS)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add host (ASCII letters in lower case) and path; columns of these names are replaced."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(F.col(url), PARTS, group), F.lit(""))

    host, path = F.translate(part(1), UPPER, LOWER), part(2)
    return pages.withColumns({"host": host, "path": path})


def ruling(rules: list[tuple[str, str]]) -> Column:
    """Struct of the longest fitting rule and its verdict, or null. ``rules``: (verdict, rule)."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda item: len(item[1])):
        host, slash, rest = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + host)
                & F.col("path").startswith(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_cells(pages: DataFrame) -> DataFrame:
    """Add cells: for each character of host and path, the cell number of it and the two before it."""
    text = F.concat(F.lit("  "), F.translate(F.concat("host", "path"), UPPER + "123456789", LOWER + "0" * 9))
    codes = F.transform(F.split(text, ""), lambda symbol: F.when(
        F.instr(F.lit(SYMBOLS), symbol) > 0, F.instr(F.lit(SYMBOLS), symbol) - 1).otherwise(WIDTH - 1))
    cells = F.expr(f"""case when host = '' and path = '' then cast(array() as array<int>)
        else transform(slice(codes, 3, size(codes)),
                       (code, at) -> (codes[at] * {WIDTH} + codes[at + 1]) * {WIDTH} + code) end""")
    return pages.withColumn("codes", codes).withColumn("cells", cells).drop("codes")


def learn_ratios(spark: SparkSession, judged: DataFrame) -> DataFrame:
    """One row with the array ``ratios``: log P(symbol | allowed) - log P(symbol | blocked) by cell.

    ``judged`` has ``cells`` and the boolean ``allowed``.
    """
    counts = (judged.select("allowed", F.explode("cells").alias("cell"))
              .groupBy("cell").agg(F.count_if("allowed").alias("yes"), F.count_if(~F.col("allowed")).alias("no")))
    grid = (spark.range(WIDTH**3).withColumnRenamed("id", "cell").join(counts, "cell", "left")
            .fillna(0, ["yes", "no"])
            .withColumns({"a": F.floor(F.col("cell") / WIDTH**2), "b": F.floor(F.col("cell") / WIDTH) % WIDTH,
                          "c": F.col("cell") % WIDTH}))

    def log_probability(n: str) -> Column:
        def over(value: Column, *context: str) -> Column:
            return F.sum(value).over(Window.partitionBy(*context))

        n_abc, n_bc, n_c = F.col(n), F.col(f"{n}_bc"), F.col(f"{n}_c")
        # A pair stands in the grid once for each symbol before it, a single symbol once for each pair.
        ways_ab = over((n_abc > 0).cast("int"), "a", "b")
        ways_b = over((n_bc > 0).cast("int"), "b") / WIDTH
        alone = (n_c + 1) / (over(n_abc) + WIDTH)
        after_b = F.when(ways_b > 0, (n_bc + ways_b * alone) / (over(n_abc, "b") + ways_b)).otherwise(alone)
        return F.log(F.when(ways_ab > 0, (n_abc + ways_ab * after_b) / (over(n_abc, "a", "b") + ways_ab))
                     .otherwise(after_b))

    grid = grid.withColumns({f"{n}_{'bc' if pair else 'c'}": F.sum(n).over(Window.partitionBy(*("bc" if pair else "c")))
                             for n in ("yes", "no") for pair in (True, False)})
    return (grid.select("cell", (log_probability("yes") - log_probability("no")).alias("ratio"))
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("cell", "ratio"))), lambda x: x["ratio"])
                 .alias("ratios")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict (``allow`` or ``block``) and score to every page."""
    spark = pages.sparkSession
    parsed = with_cells(with_host_and_path(pages, url)).withColumn("ruling", ruling(rules))
    known = (parsed.where("ruling is not null")
             .select("cells", (F.col("ruling.verdict") == "allow").alias("allowed")))
    ratios = learn_ratios(spark, known).transform(checkpointed)

    def scored(frame: DataFrame) -> DataFrame:
        total = F.aggregate("cells", F.lit(0.0), lambda sum_, cell: sum_ + F.get(F.col("ratios"), cell))
        return (frame.withColumn("ratios", ratios.scalar())
                .withColumn("score", F.coalesce(total / F.nullif(F.size("cells"), F.lit(0)), F.lit(0.0)))
                .drop("ratios"))

    def of(measure, allowed: bool) -> Column:
        return measure(F.when(F.col("allowed") == allowed, F.col("score")))

    spread = of(F.stddev_pop, True) + of(F.stddev_pop, False) + 1e-9
    between = (of(F.avg, True) * (of(F.stddev_pop, False) + 5e-10)
               + of(F.avg, False) * (of(F.stddev_pop, True) + 5e-10)) / spread
    threshold = scored(known).agg(F.coalesce(between, F.lit(0.0)).alias("threshold")).transform(checkpointed)
    own = F.when(F.col("score") >= threshold.scalar(), "allow").otherwise("block")
    return (scored(parsed)
            .withColumns({"rule": F.col("ruling.rule"), "verdict": F.coalesce("ruling.verdict", own)})
            .drop("cells", "ruling"))

"""Mix documents from several sources to target shares of the words.

A source whose target is *c* times its size needs each of its documents
*c* times on average.  The whole copies are taken as they are; the
fractional rest is rounded by the pivotal method (Deville and Tille, 1998):
two documents exchange words until one has a whole number of copies, and
which one wins is drawn so that every document keeps its expected copies.
The words of a source are preserved in every exchange, so the total stays
on target, which independent draws would miss by far more.

Documents meet in small groups; each group leaves at most one document
undecided, and these meet again in the next level of a reduction tree.  The
last group of a source makes up for what rounding its last document costs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.columns import let, word_count
from linkrank.llm.linking import small
from linkrank.session import checkpoint_dir

GROUP = 64


def source_targets(sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` with one row per source, null included.

    ``share`` times all words are shared out in proportion to the weights,
    which repeat over the sources in code-point order, null last.  A target
    stops at ``most`` times its source's size; the excess is shared again
    among the others by weight.  Sources are capped in order of size per
    weight, so the final level follows from running sums over the sources:
    a table of distinct source names, not of documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source meets in these windows.
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.select(
        "source",
        "source_size",
        F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1).alias("w"),
        (F.sum("source_size").over(everything) * F.lit(share)).alias("all"),
    ).withColumn("cap", F.col("source_size") * F.lit(most))
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("all") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("w").over(onwards)
    # The first source that stays under its cap fixes the words per weight of all later ones.
    leveled = weighed.withColumn("level", level).withColumn(
        "final", F.max(F.when(F.col("level") * F.col("w") <= F.col("cap"), F.col("level"))).over(everything)
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("final") * F.col("w"), F.col("cap")))
    return leveled.select("source", "source_size", target.alias("target"))


def _draw(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(float(1 << 53))


def _meet(state: Column, new: Column, seed: int) -> Column:
    """One exchange between the undecided document and the next one.

    Documents hold ``(id, size, part)``, ``part`` being the expected extra
    copies.  All that can move goes to one of the two: it rises to a full
    copy, or the other drops to none, whichever comes first.
    """
    a, b = state["open"], new
    held = a["size"] * a["part"] + b["size"] * b["part"]
    # The extreme outcomes: all words moved towards a, or towards b.
    a_most = F.least(F.lit(1.0), held / a["size"])
    b_most = F.least(F.lit(1.0), held / b["size"])
    a_least = (held - b["size"] * b_most) / a["size"]
    b_least = (held - a["size"] * a_most) / b["size"]
    to_a = F.when(a_most > a_least, (a["part"] - a_least) / (a_most - a_least)).otherwise(F.lit(0.5))
    wins = _draw(seed, a["id"], b["id"]) < to_a
    part_a, part_b = F.when(wins, a_most).otherwise(a_least), F.when(wins, b_least).otherwise(b_most)
    # a is settled where it rose to a full copy or dropped to none; else b is.
    a_done = F.when(wins, held >= a["size"]).otherwise(held < b["size"])
    settled = lambda x, part: F.struct(x["id"].alias("id"), x["size"].alias("size"), F.round(part).cast("long").alias("more"))
    going = lambda x, part: F.struct(x["id"].alias("id"), x["size"].alias("size"), part.alias("part"))
    return F.struct(
        F.when(a_done, going(b, part_b)).otherwise(going(a, part_a)).alias("open"),
        F.when(a_done, settled(a, part_a)).otherwise(settled(b, part_b)).alias("done"),
    )


def _reduce(group: Column, seed: int) -> Column:
    """``open`` (the one document left undecided) and ``done`` for a small sorted group."""
    none = F.slice(F.transform(group, lambda x: F.struct(x["id"].alias("id"), x["size"].alias("size"), F.lit(0).cast("long").alias("more"))), 1, 0)
    return F.aggregate(
        F.slice(group, 2, F.size(group)),
        F.struct(F.element_at(group, 1).alias("open"), none.alias("done")),
        lambda state, new: let(
            _meet(state, new, seed),
            lambda met: F.struct(met["open"].alias("open"), F.array_append(state["done"], met["done"]).alias("done")),
        ),
    )


def _balanced(reduced: Column) -> Column:
    """The documents of ``reduced``, its open one rounded and others changed to make up for it.

    The open document may be a long one.  From the longest down, each of the
    others is taken or left out instead if that brings the words nearer to
    what was asked for.
    """
    whole = F.round(reduced["open"]["part"])
    by_size = F.transform(reduced["done"], lambda x: F.struct(x["size"].alias("size"), x["id"].alias("id"), x["more"].alias("more")))
    none = F.slice(reduced["done"], 1, 0)

    def step(state: Column, doc: Column) -> Column:
        gain = F.when(doc["more"] == 0, doc["size"]).otherwise(-doc["size"])
        turn = F.abs(state["lack"] - gain) < F.abs(state["lack"])
        more = F.when(turn, 1 - doc["more"]).otherwise(doc["more"])
        return F.struct(
            F.when(turn, state["lack"] - gain).otherwise(state["lack"]).alias("lack"),
            F.array_append(state["done"], F.struct(doc["id"].alias("id"), doc["size"].alias("size"), more.alias("more"))).alias("done"),
        )

    start = F.struct(((reduced["open"]["part"] - whole) * reduced["open"]["size"]).alias("lack"), none.alias("done"))
    first = F.aggregate(F.sort_array(by_size, False), start, step)
    # What is still lacking then may suit a longer one.
    done = let(first, lambda state: F.aggregate(state["done"], F.struct(state["lack"].alias("lack"), none.alias("done")), step))["done"]
    return F.array_append(done, F.struct(reduced["open"]["id"].alias("id"), reduced["open"]["size"].alias("size"), whole.cast("long").alias("more")))


def mix(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``copies`` (0, 1 or 2 at the default shares) is how often the mix takes
    the document.  A null text has no words; documents without words are
    taken zero times.  Repeated rows are rounded separately.  Results depend
    on the rows and ``seed`` alone.  ``shares`` are the options of
    :func:`source_targets`.

    The texts are read once, for their word counts.  Each source's documents
    are dealt by hash into groups of about ``GROUP``, so a source with most
    of the rows is reduced by as many tasks as any other part of the data.
    """
    checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sizes, **shares).checkpoint()
    counts = sizes.where("size > 0").groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    plan = targets.alias("t").join(counts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
    plan = plan.select("t.*", F.coalesce("n", F.lit(0)).alias("n"), (F.col("target") / F.greatest("source_size", F.lit(1))).alias("rate"))
    most = plan.agg(F.max("n")).first()[0] or 0
    left = most if most > GROUP else 0
    # One row per source: sent to the documents, so that those of a large source need not meet in one task.
    plan = small(plan)

    def by_source(rows: DataFrame, *wanted) -> DataFrame:
        return rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))).select("r.*", *wanted)

    waiting = by_source(sizes.where("size > 0"), "n", (F.col("rate") - F.floor("rate")).alias("part")).select(
        "source", "n", F.struct(F.col("doc_id").alias("id"), "size", "part").alias("doc")
    )
    # About one group of each source waits for the end, to make up for the rounding of what is left then.
    last_group = F.pmod(F.xxhash64("doc.id", F.lit("last")), F.ceil(F.col("n") / GROUP)) == 0
    spare, waiting = waiting.where(last_group).select("source", "doc"), waiting.where(~last_group)
    settled = sizes.where("size = 0").select("source", "doc_id", "size", F.lit(0).cast("long").alias("more"))
    level = 0
    while left:
        groups = F.ceil(F.col("n") / GROUP)
        reduced = (
            waiting.groupBy("source", groups.alias("n"), F.pmod(F.xxhash64("doc.id", F.lit(level)), groups).alias("group"))
            .agg(F.sort_array(F.collect_list("doc")).alias("docs"))
            .select("source", "n", _reduce(F.col("docs"), seed + level).alias("r"))
            .checkpoint()
        )
        settled = settled.unionByName(reduced.select("source", F.explode("r.done").alias("d")).select("source", F.col("d.id").alias("doc_id"), "d.size", "d.more"))
        waiting = reduced.select("source", "n", F.col("r.open").alias("doc"))
        left, level = (0 if left <= GROUP else -(-left // GROUP)), level + 1
    ends = spare.unionByName(waiting.select("source", "doc")).groupBy("source").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    last = ends.select("source", F.explode(let(_reduce(F.col("docs"), seed + level), _balanced)).alias("d")).select(
        "source", F.col("d.id").alias("doc_id"), "d.size", "d.more"
    )
    return by_source(settled.unionByName(last), "source_size", "target", "rate").select(
        "doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, F.floor("rate") + F.col("more")).otherwise(0).cast("long").alias("copies")
    )


def mixed_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words each document contributes to the mix, beside its source's size and target."""
    mixed = mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")

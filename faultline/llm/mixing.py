"""Mix sources to target weights, block by block.

The words of each source form one stream, cut into blocks of fixed length; the
last block holds the rest. A source takes block slots until they hold the words
that its target asks for, and only the first words of the last one. All slots are
shuffled and dealt into output shards of equal size. So a shard draws how many slots
it has of each source, as in a multinomial draw, while the total of every source is
exact, however small it is. Slot t of a source takes block ``permutation(t mod
blocks)``: every block is used once before any is used again. Everything is a
DataFrame expression, so the whole mix runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.store import documents, stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1024
#: Blocks in an output shard; about four million words.
SHARD_SLOTS = 4096
#: With more shards than this, several share a partition.
MOST_PARTITIONS = 10_000
#: Documents of a source are numbered within this many chunks, so that no task
#: orders a whole source.
CHUNKS = 4096
#: Slots are listed by tasks that take so many at a time.
SLICE = 1 << 13
ROUNDS = 12
#: With more sources than this, their targets are joined by a shuffle.
BROADCAST_SOURCES = 100_000
_WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space after it, and any before the first word.
_SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def permuted(index: Column, n: Column, seed: Column, rounds: int = ROUNDS, inverse: bool = False) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to n - 1, or with
    ``inverse`` the index at that place.

    A swap-or-not shuffle: each round pairs the indexes as x and k - x modulo n
    and swaps each pair or not by a hash bit, so it is a permutation for any n.
    """
    def swap(x: Column, turn: Column) -> Column:
        partner = (F.pmod(F.xxhash64(seed, turn), n) + n - x) % n
        return F.when(F.pmod(F.xxhash64(seed, turn, F.greatest(x, partner)), F.lit(2)) == 1, partner).otherwise(x)

    # Each swap undoes itself, so the inverse makes them in reverse.
    turns = F.sequence(F.lit(rounds), F.lit(1), F.lit(-1)) if inverse else F.sequence(F.lit(1), F.lit(rounds))
    return F.aggregate(turns, index, swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The sources, in code point order with null last, get the weights in turn
    and share ``share`` times all words. No target exceeds ``most_repeats``
    times its source; the excess goes to the others by weight. The common
    level of words per weight is the highest that any set of the most easily
    filled sources leaves for the others.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    whole = Window.partitionBy()
    filled = Window.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(filled), F.lit(0.0))
    level = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats))
            .withColumn("level", level)
            .select("source", "source_size", F.least("most", F.max("level").over(whole) * F.col("weight")).alias("target")))


def block_slots(targets: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """(source, block, pass, words, shard): the blocks that make up the mix, how many
    words from its start each one gives, and the output shard that it goes to. Every
    shard has ``shard_slots`` blocks; the last one has the rest."""
    key, whole = F.xxhash64("source", F.lit(seed)), F.lit(block_words).cast("long")
    # Whole passes take every word; the rest comes from the first blocks of one more
    # pass. Where the source's short last block is among those, they hold ``gap`` fewer words.
    sized = (targets.filter("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words))
             .withColumn("wanted", F.round("target").cast("long"))
             .withColumn("passes", F.floor(F.col("wanted") / F.col("source_size")))
             .withColumn("rest", F.col("wanted") - F.col("passes") * F.col("source_size"))
             .withColumn("gap", F.col("blocks") * whole - F.col("source_size"))
             .withColumn("short", permuted(F.col("blocks") - 1, F.col("blocks"), key, inverse=True))
             .withColumn("span", F.col("rest") + F.when(F.col("rest") > F.col("short") * whole + whole - F.col("gap"), F.col("gap")).otherwise(0))
             .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("span") / block_words)))
    earlier = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    place = permuted(F.col("earlier") + F.col("slot"), F.col("all_slots"), F.lit(seed))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    words = F.when(turn < F.col("passes"), whole).otherwise(
        F.least(whole, F.col("span") - (F.col("slot") - F.col("passes") * F.col("blocks")) * whole))
    return (sized.filter("slots > 0").withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
            .withColumn("earlier", F.coalesce(F.sum("slots").over(earlier), F.lit(0)))
            .withColumn("slice", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLICE))))
            .repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "slice")
            .withColumn("slot", F.explode(F.sequence(F.col("slice") * SLICE,
                                                     F.least(F.col("slots"), (F.col("slice") + 1) * SLICE) - 1)))
            .select("source", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), key).alias("block"),
                    turn.alias("pass"), words.alias("words"),
                    F.floor(place / shard_slots).alias("shard")))


def plan_mix(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """What the mix takes of each document: doc_id, text_key (a hash of the
    text), source, size (words), source_size, target, taken, and ``parts``, an
    array of (pass, first, last, shard): word ranges of the document, one per block,
    and the output shard of each.

    A null text has no words; null sources form one source. Rows that repeat
    doc_id, source and text are one document. Equal input gives equal output.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"))
                   .dropDuplicates(), "document-sizes")
    targets = stored(source_targets(sizes), "source-targets")
    chunked = sizes.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(CHUNKS)))
    before = Window.orderBy("chunk").partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunked.groupBy("source", "chunk").agg(F.sum("size").alias("words"))
              .withColumn("base", F.coalesce(F.sum("words").over(before), F.lit(0)))
              .select(F.col("source").alias("of"), F.col("chunk").alias("at"), "base"))
    inside = Window.partitionBy("source", "chunk").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (chunked.withColumn("begin", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(chunks, F.col("source").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("at")))
              .withColumn("begin", F.col("begin") + F.col("base"))
              .select("doc_id", "text_key", "source", "size", "begin"))
    block = F.explode(F.sequence(F.floor(F.col("begin") / block_words),
                                 F.floor((F.col("begin") + F.col("size") - 1) / block_words)))
    # The blocks grow with the documents, so they are never broadcast.
    used = (block_slots(targets, seed, block_words, shard_slots).groupBy("source", "block")
            .agg(F.collect_list(F.struct("pass", "words", "shard")).alias("passes"))
            .select(F.col("source").alias("of"), F.col("block").alias("taken_block"), "passes").hint("merge"))
    first = F.greatest(F.col("block") * block_words - F.col("begin"), F.lit(0))

    def part(use: Column) -> Column:
        last = F.least(F.col("block") * block_words + use["words"] - F.col("begin"), F.col("size")) - 1
        return F.struct(use["pass"].alias("pass"), first.alias("first"), last.alias("last"), use["shard"].alias("shard"))

    taken = (placed.filter("size > 0").withColumn("block", block)
             .join(used, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("taken_block")), "left")
             .withColumn("part", F.filter(F.transform("passes", part), lambda p: p["first"] <= p["last"]))
             .groupBy("doc_id", "text_key", "source", "size").agg(F.flatten(F.collect_list("part")).alias("parts")))
    nothing = placed.filter("size = 0").select("doc_id", "text_key", "source", "size", F.array().cast(taken.schema["parts"].dataType).alias("parts"))
    words = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["last"] - p["first"] + 1)
    targets = targets.withColumnRenamed("source", "of")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    return (taken.unionByName(nothing).withColumn("taken", words)
            .join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of"))


def mixed_shards(docs: DataFrame, seed: int = 0, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix as rows of (shard, document), dealt by output shard: each lies whole in
    one partition, so writing the result gives files of whole shards.

    Each run of neighbouring words that one pass takes of a document for one shard is
    a row. ``document`` has the columns of ``docs``, with its own text and, where the
    column exists, its own n_chars. Documents taken whole keep their text.
    """
    plan = stored(plan_mix(docs, seed, shard_slots=shard_slots).filter("taken > 0")
                  .select(F.col("doc_id").alias("id"), "text_key", F.col("source").alias("of"),
                          F.col("size").alias("words"), F.array_sort("parts").alias("parts")), "mix-plan")

    def extend(runs: Column, part: Column) -> Column:
        last = F.element_at(runs, -1)
        joins = (F.size(runs) > 0) & (last["pass"] == part["pass"]) & (last["shard"] == part["shard"]) & (last["last"] + 1 == part["first"])
        longer = F.struct(last["pass"].alias("pass"), last["first"].alias("first"), part["last"].alias("last"), last["shard"].alias("shard"))
        return F.when(joins, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(part)))

    runs = F.aggregate("parts", F.expr("slice(parts, 1, 0)"), extend)
    row = F.struct(*docs.columns)
    spaced = F.regexp_extract_all("doc.text", F.lit(_SPACED_WORD), F.lit(0))
    text = F.when(F.col("run.last") - F.col("run.first") + 1 == F.col("words"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(spaced, F.col("run.first").cast("int") + 1, (F.col("run.last") - F.col("run.first") + 1).cast("int")), ""))
    rows = (docs.select(row.alias("doc"))
            .join(plan.withColumn("run", F.explode(runs)).hint("merge"),
                  F.col("doc.doc_id").eqNullSafe(F.col("id")) & F.col("doc.source").eqNullSafe(F.col("of"))
                  & (F.xxhash64("doc.text") == F.col("text_key")))
            .withColumn("text", text))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    last = plan.agg(F.max(F.array_max(F.transform("parts", lambda p: p["shard"])))).first()[0] or 0
    return (rows.select(F.col("run.shard").cast("int").alias("shard"), F.struct(*(own.get(c, F.col("doc")[c]).alias(c) for c in docs.columns)).alias("document"))
            .repartitionById(min(last + 1, MOST_PARTITIONS), "shard"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of ``mixed_shards``, still dealt by shard."""
    return mixed_shards(docs, seed).select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, beside its
    source's size and target, and which output shards they go to."""
    shards = F.array_sort(F.array_distinct(F.transform("parts", lambda p: p["shard"]))).alias("shards")
    return plan_mix(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", shards)

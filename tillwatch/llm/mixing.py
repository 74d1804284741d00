"""Mix the sources of a corpus to target weights, in blocks of words.

Each source's documents are laid end to end and cut into blocks of
``block_words`` words. The mix consists of slots, one block each, grouped into
shards. Every slot draws its shard by a seeded hash, so the source counts of a shard
are a multinomial draw with the target weights, while over the whole mix every source
gets exactly its share. The k-th slot of a source holds the block at the k-th place of
that source's own index permutation, which starts again once all its blocks are used.

Everything is DataFrame operations. A hot source is one row in the plan and many
slots and blocks afterwards; none of its steps gathers a source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.placement import running_start
from tillwatch.sources.sinks import shared_folder

WORD = r"[^\x20\x09-\x0D]+"

# Primes near 2^29. Multiplying by a prime that does not divide n permutes the
# indexes 0..n-1 modulo n, and the products stay within 64 bits.
_STRIDES = (536870909, 536870879, 536870869, 536870849, 536870839, 536870837, 536870819, 536870813)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0..n-1 chosen by ``seed``."""
    strides = F.array(*[F.lit(p).cast("bigint") for p in _STRIDES])
    usable = F.filter(strides, lambda p: (n == 1) | (p % n != 0))
    stride = F.element_at(usable, (F.pmod(seed, F.size(usable)) + 1).cast("int"))
    return F.pmod(index * stride + F.pmod(F.xxhash64(seed), n), n)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Words each source should give, from rows of (source_key, source, source_size).

    Sources in code point order, NULL last, take the ``weights`` in turn. They
    share the words of all sources by weight, but none gives more than
    ``max_repeats`` times its size; what it can't give is shared by the others.
    That is one common level of words per weight, found from running sums over
    the sources in the order in which they reach their limit.
    """
    all_rows = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    given = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(all_rows)
    levels = weighted.withColumn("_level", (total - given) / sharing)
    level = F.max("_level").over(all_rows)
    return levels.withColumn("target", F.least(limit, level * F.col("weight"))).drop("_level", "weight")


def _slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: shard, slot, source_key, pass, block and words to take.

    Shards hold ``shard_slots`` slots on average.
    """
    size, words = F.col("source_size"), F.round("target").cast("bigint")
    plan = (
        targets.where((size > 0) & (words > 0))
        .withColumn("_blocks", F.ceil(size / block_words).cast("bigint"))
        .withColumn("_passes", F.floor(words / size).cast("bigint"))
        .withColumn("_rest", words % size)
        .withColumn("_slots", F.col("_passes") * F.col("_blocks") + F.ceil(F.col("_rest") / block_words).cast("bigint"))
    )
    plan = plan.withColumn("_shards", F.ceil(F.sum("_slots").over(Window.partitionBy()) / shard_slots))
    step = 4096  # a source's slots are laid out in runs, so that no array grows with the source
    # A few rows become very many: with a given number of partitions, Spark doesn't merge them into one task.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = plan.withColumn("_run", F.explode(F.sequence(F.lit(0), F.floor((F.col("_slots") - 1) / step)))).repartition(
        tasks, "source_key", "_run"
    )
    first = F.col("_run") * step
    slots = runs.withColumn("_k", F.explode(F.sequence(first, F.least(first + step, F.col("_slots")) - 1)))
    turn, place = F.floor(F.col("_k") / F.col("_blocks")).cast("bigint"), F.col("_k") % F.col("_blocks")
    draw = F.xxhash64(F.lit(seed), "source_key", "_k")
    slots = slots.withColumn("shard", F.pmod(draw, "_shards")).withColumn("_draw", draw)
    in_shard = Window.partitionBy("shard").orderBy("_draw", "source_key", "_k")  # about shard_slots rows
    return slots.select(
        "shard",
        (F.row_number().over(in_shard) - 1).cast("bigint").alias("slot"),
        "source_key",
        turn.alias("pass"),
        permuted(place, F.col("_blocks"), F.xxhash64(F.lit(seed), "source_key")).alias("block"),
        F.when(turn < F.col("_passes"), F.lit(block_words))
        .otherwise(F.least(F.lit(block_words), F.col("_rest") - place * block_words))
        .cast("bigint")
        .alias("_take"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = 3,
    block_words: int = 64,
    shard_slots: int = 8192,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, source, text) to the target weights.

    Returns two DataFrames:

    * the documents: row (a number for each input row), doc_id, text_hash,
      source, size, source_size, target (both of its source);
    * the mix: row, doc_id, shard, slot, at (place in the slot), pass (0 for the
      first use of a source's words, 1 for the second ...), first_word and
      words (the run of the document's words in that place).

    Texts that are NULL or hold no words have size 0 and no part in the mix.
    Repeated rows are documents of their own. A NULL source is a source. An
    empty table gives two empty tables. The last slot of a source is cut to its
    target; a source's total is less than one block from it.
    """
    shared_folder(docs.sparkSession)
    sized = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.xxhash64("text").alias("text_hash"),
        word_count(F.col("text")).alias("size"),
    ).checkpoint()
    sizes = sized.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).checkpoint()
    placed = running_start(sized.where("size > 0"), "source_key", "size", ["doc_id", "text_hash"], "_start", tie=("row",))
    end = F.col("_start") + F.col("size")
    pieces = placed.withColumn(
        "block",
        F.explode(F.sequence(F.floor(F.col("_start") / block_words), F.floor((end - 1) / block_words))),
    )
    block_start = F.col("block") * block_words
    pieces = pieces.select(
        "row",
        "doc_id",
        "source_key",
        "block",
        F.greatest(F.col("_start") - block_start, F.lit(0)).alias("at"),
        F.greatest(block_start - F.col("_start"), F.lit(0)).alias("first_word"),
        (F.least(end, block_start + block_words) - F.greatest("_start", block_start)).alias("_length"),
    )
    mix = (
        # Slots come out of a few rows, so their size is underestimated: they must not be broadcast.
        pieces.join(_slots(targets, block_words, shard_slots, seed).hint("merge"), ["source_key", "block"])
        .withColumn("words", F.least(F.col("_length"), F.col("_take") - F.col("at")))
        .where("words > 0")
        .select("row", "doc_id", "shard", "slot", "at", "pass", "first_word", "words")
    )
    documents = sized.join(targets.select("source_key", "source_size", "target"), "source_key").drop("source_key")
    return documents, mix


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    documents, mix = mix_sources(docs, **options)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: one row for each pass over a document, with the words taken in it.

    A document used in full keeps its text as it is; of one used in part, the
    words taken are joined by single spaces. ``n_chars``, where it is a column,
    follows the text. Other columns stay. Rows that repeat both doc_id and text
    all give what the first of them gives.
    """
    documents, mix = mix_sources(docs, **options)
    firsts = documents.groupBy("doc_id", "text_hash").agg(F.min("row").alias("row"), F.first("size").alias("_size"))
    runs = mix.groupBy("row", "pass").agg(
        F.sum("words").alias("_taken"), F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_runs")
    )
    runs = runs.join(firsts, "row").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_size", "_taken", "_runs")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    part = F.array_join(
        F.flatten(F.transform("_runs", lambda r: F.slice(F.col("_words"), (r.first_word + 1).cast("int"), r.words.cast("int")))), " "
    )
    whole = F.col("_taken") == F.col("_size")
    out = (
        docs.join(runs, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
        .withColumn("_words", F.when(~whole, words))
        .withColumn("text", F.when(whole, F.col("text")).otherwise(part))
    )
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("bigint"))
    return out.select(*docs.columns)

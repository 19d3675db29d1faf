"""Spelling variants: words one edit apart, found by walking a trie of all words level by level.

The trie is a table of nodes with their children. A state ``(word, position,
node, edits)`` says how far a word has come on the way to some node; joining the
states of one level with its nodes gives the states of the next. Each word is
also entered backwards: if two words differ in their first half, their second
halves agree, so the walk starts below half a word, where nodes have few children.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import whole_text
from reelrank.sources.workspace import materialise

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FORWARD, BACKWARD, END = ">", "<", "\n"


def letter_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, word`` for every longest run of Latin letters, with A-Z in lower case; a null text has none."""
    lower = F.translate(whole_text(), CAPITALS, CAPITALS.lower())
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(r"[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n`` for words of at least ``min_chars`` code points that occur ``min_count`` times; nulls are ignored."""
    long_enough = words.where(F.char_length("word") >= min_chars)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _node(path: Column) -> Column:
    return F.xxhash64(path)


def _spellings(words: DataFrame) -> DataFrame:
    """``path, start``: each word forwards and backwards, and how much of it a near word must share there."""
    half = F.char_length("word") / 2
    both = F.array(
        F.struct(F.concat(F.lit(FORWARD), "word", F.lit(END)).alias("path"), (1 + F.floor(half)).cast("int").alias("start")),
        F.struct(F.concat(F.lit(BACKWARD), F.reverse("word"), F.lit(END)).alias("path"), (1 + F.ceil(half)).cast("int").alias("start")),
    )
    return words.select(F.inline(both))


def _trie(spellings: DataFrame) -> DataFrame:
    """``node, level, children`` for the nodes that two or more words pass.

    A child that a single word passes is a leaf and holds that word; any other
    one tells which characters may follow it. A near word is at most one
    character longer, so edges begin one level above a word's own start.
    """
    steps = F.sequence(F.col("start") - 1, F.char_length("path") - 1)
    edges = spellings.select("path", F.explode(steps).alias("level")).select(
        "level",
        "path",
        _node(F.expr("left(path, level)")).alias("node"),
        F.expr("substring(path, level + 1, 1)").alias("char"),
        _node(F.expr("left(path, level + 1)")).alias("child"),
    )
    edges = edges.groupBy("level", "node", "char", "child").agg(F.count("*").alias("n"), F.max("path").alias("path"))
    edges = materialise(edges, "trie-edges")
    following = edges.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_list("char"), "").alias("following"))
    child = F.struct("char", "child", "following", F.when(F.col("n") == 1, F.col("path")).alias("leaf"))
    nodes = edges.join(following, "child", "left").groupBy("level", "node").agg(F.collect_list(child).alias("children"), F.sum("n").alias("n"))
    return nodes.where("n > 1").drop("n")


def _next_states(states: DataFrame) -> DataFrame:
    """States below the children of each state's node, or the word found (``near``) where the child is a leaf.

    Only longer words, and later ones of the same length, are looked for, so a pair shows up once in each direction of reading.
    """
    steps = states.select("path", "position", "edits", "level", F.inline("children"))
    own, after = F.expr("substring(path, position + 1, 1)"), F.expr("substring(path, position + 2, 1)")
    inner, first = F.col("leaf").isNull(), F.col("edits") == 0
    char, following = F.col("char"), F.col("following")
    rest_alike = F.expr("substring(leaf, level + 1) = substring(path, position + 1)")
    extra = F.char_length("leaf") - F.char_length("path")
    later = (extra == 1) | ((extra == 0) & (F.col("leaf") > F.col("path")))
    one_edit = later & (F.levenshtein("leaf", "path", 1) == 1)

    def state(valid, moved, edits, near=None):
        return F.struct(valid.alias("valid"), (F.col("position") + moved).alias("position"), edits.alias("edits"), F.lit(near).cast("string").alias("near") if near is None else near.alias("near"))

    ways = F.array(
        state(inner & (char == own) & (first | F.contains(following, after)), 1, F.col("edits")),
        state(inner & first & (char > own) & (own != END) & F.contains(following, after), 1, F.lit(1)),
        state(inner & first & (char != own) & F.contains(following, own), 0, F.lit(1)),
        state(~inner & F.when(first, one_edit).otherwise(rest_alike), 0, F.col("edits"), F.col("leaf")),
    )
    taken = steps.select("path", "child", F.inline(F.filter(ways, lambda way: way["valid"])))
    return taken.select("path", F.col("child").alias("node"), "position", "edits", "near")


def _word(path: Column) -> Column:
    inside = F.substring(path, F.lit(2), F.char_length(path) - 2)
    return F.when(F.startswith(path, F.lit(BACKWARD)), F.reverse(inside)).otherwise(inside)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` for all words that differ by one inserted, deleted or replaced code point, each pair both ways.

    ``words`` has distinct, non-null words in column ``word``. There is one
    step for each level at which two words still run together, so the number of
    steps depends on the longest common part, not on the number of words. A
    node that very many words pass is split by adaptive execution.
    """
    spark = words.sparkSession
    spellings = materialise(_spellings(words), "spellings")
    trie = materialise(_trie(spellings), "trie")
    starts = spellings.select("path", _node(F.expr("left(path, start)")).alias("node"), F.col("start").alias("position"), F.lit(0).alias("edits"))
    starts = materialise(starts.join(trie.select("node"), "node", "left_semi"), "trie-starts")
    waiting = sorted(row.position for row in starts.select("position").distinct().collect())
    level, states, found = 0, None, starts.select("path", F.lit(None).cast("string").alias("near")).limit(0)
    while waiting or states is not None:
        level = level + 1 if states is not None else waiting[0]
        new = starts.where(F.col("position") == level).select("path", "node", "position", "edits")
        states = new if states is None else states.union(new)
        waiting = [start for start in waiting if start > level]
        steps = materialise(_next_states(states.join(trie.where(F.col("level") == level), "node")), "trie-states")
        found = found.union(steps.where("near is not null").select("path", "near"))
        states = steps.where("near is null").select("path", "node", "position", "edits")
        states = None if states.isEmpty() else states
    pair = F.array(_word(F.col("path")), _word(F.col("near")))
    pairs = found.select(pair.alias("pair")).select(F.explode(F.array("pair", F.reverse("pair"))).alias("pair"))
    return pairs.select(F.col("pair")[0].alias("word"), F.col("pair")[1].alias("near")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain of forms from each word that has one, doubling the steps each time."""
    roots = materialise(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("end"))
        ends = roots.join(onward, "root", "left").select("word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved"))
        roots = materialise(ends, "roots")
    return roots.select("word", "root")


def spelling_forms(words: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of ``words``, which has a row per occurrence.

    A word's form is its most frequent near word (of equally frequent ones the
    first in code-point order), if that occurs at least ``ratio`` times as often, else
    null. The root is where the chain of forms ends, the word itself if it has
    no form. ``ratio`` must be above 1, or chains could turn in circles. Null words and other columns are ignored.
    """
    counted = materialise(vocabulary(words, min_chars, min_count), "vocabulary")
    near = near_words(counted.select("word")).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    usual = -F.col("best.col1") >= ratio * F.col("n")
    judged = counted.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.col1")).alias("form_n"),
    )
    judged = materialise(judged, "spelling-forms")
    rooted = judged.join(_roots(judged.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

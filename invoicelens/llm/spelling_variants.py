"""Grouping spelling variants: words that differ by one letter, and the common form of each.

The words of the corpus form a trie, kept as a table of edges. The search for the words near each
word is a frontier of states (word, node, edits) that moves down the trie level by level: a join
with the edges of one level lets each state follow the next letter, or spend its one edit on
replacing or skipping a letter. States that reach the end of a word with the edit spent are
neighbours.

Near the root a node has many children, so an edit there would open many states. Of any two words
one edit apart, however, either the first or the second half is untouched. So the frontier moves
down two tries, one of the words and one of the words reversed, and starts at the middle of each.
"""

from __future__ import annotations

from math import log2, log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import text_or_empty, written

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
# A form is at least this many times as frequent as the word it stands for.
DOMINANCE = 10
# Marks the end of a word in the tries; it isn't a letter.
END = "|"
# Down to this depth the levels of the tries are one letter apart.
ONE_APART = 32


def level_depths(longest: int) -> list[int]:
    """Depth of each level: one letter apart at first, further apart later, so that long words have few."""
    depths = [0]
    while depths[-1] <= longest:
        depths.append(depths[-1] + max(1, 2 * depths[-1] // ONE_APART))
    return depths


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """Words with enough letters and how often they occur in all texts (n), A-Z taken as a-z."""
    found = docs.select(F.explode(F.regexp_extract_all(
        text_or_empty(text), F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))).alias("word"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return found.groupBy(lower.alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def node(depth: Column) -> Column:
    """The trie node that a spelling reaches at a depth."""
    return F.xxhash64("side", F.substring("spelling", F.lit(1), depth))


def bit_of(letter: Column) -> Column:
    """One of 64 bits for a letter."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (F.ascii(letter) % 64).cast("int"))


def trie_edges(spellings: DataFrame, depths: list[int]) -> DataFrame:
    """Edges from the middle of each spelling to its end: level, node, label, child and the letters after it.

    ``following`` has a bit for each letter that comes after the label in some word.
    """
    depth = F.array(*map(F.lit, depths))
    length = F.length("spelling")  # with the end mark
    middle = F.floor((length - 1) / 2).cast("int")
    levels = F.when(length <= ONE_APART, F.sequence(middle, length - 1)).otherwise(F.filter(
        F.sequence(F.lit(0), F.lit(len(depths) - 2)),
        lambda level: (F.get(depth, level) < length) & (F.get(depth, level + 1) > middle)))
    at = (spellings.select("side", "spelling", F.explode(levels).alias("level"))
          .withColumn("start", F.get(depth, F.col("level"))).withColumn("stop", F.get(depth, F.col("level") + 1)))
    letter = F.substring("spelling", F.col("stop") + 1, F.lit(1))
    return (at.select("level", node(F.col("start")).alias("node"),
                      F.substring("spelling", F.col("start") + 1, F.col("stop") - F.col("start")).alias("label"),
                      node(F.col("stop")).alias("child"), F.when(letter != "", bit_of(letter)).alias("next"))
            .groupBy("level", "node", "label", "child").agg(F.coalesce(F.bit_or("next"), F.lit(0)).alias("following")))


def next_states(frontier: DataFrame, edges: DataFrame, width: int) -> DataFrame:
    """One level down: states that follow an edge, and states that spend their edit on it.

    A state has read ``place`` letters of its spelling. Replacing a letter leads to the word that is
    later in the alphabet only, and skipping one to the shorter word, so each pair is found once.
    The letter that must come next is looked up in the edge, which drops most dead ends at once.
    """
    own = F.substring("spelling", F.col("place") + 1, F.lit(width))
    longer = F.substring("spelling", F.col("place") + 1, F.lit(width + 1))
    label, unspent = F.col("label"), ~F.col("spent")

    def goes_on(place: Column) -> Column:
        letter = F.substring("spelling", place + 1, F.lit(1))
        return F.when(letter == "", label.endswith(END)).otherwise(
            F.col("following").bitwiseAND(bit_of(letter)) != 0)

    def one_edit(text: Column) -> Column:
        return F.levenshtein(text, label, 1) == 1
    # For labels of one letter, a skip leads to the letter after it, and any other letter is a replacement.
    replaced = F.lit(True) if width == 1 else (F.length(own) == F.length(label)) & one_edit(own)
    shorter = (F.substring(longer, 2, 1) == label if width == 1
               else (F.length(longer) == F.length(label) + 1) & one_edit(longer))
    after, skipped = F.col("place") + F.length("label"), F.col("place") + F.length("label") + 1
    follows = ~unspent & (own == label) & goes_on(after)
    replaces = unspent & (own < label) & goes_on(after) & replaced
    skips = unspent & shorter & goes_on(skipped)
    places = F.array_compact(F.array(F.when(follows | replaces, after), F.when(skips, skipped)))
    return (frontier.join(edges, "node").where(follows | replaces | skips)
            .select("side", "spelling", F.explode(places).alias("place"), F.col("child").alias("node"), "label"))


def near_words(words: DataFrame) -> DataFrame:
    """Every two words that differ by one inserted, deleted or replaced letter, once: (a, b)."""
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.concat("word", F.lit(END)).alias("spelling")),
                              F.struct(F.lit(1).alias("side"), F.concat(F.reverse("word"), F.lit(END)).alias("spelling"))))
    spellings = written(words.select(sides.alias("s")).select("s.*"), "spellings")
    longest = spellings.agg(F.max(F.length("spelling"))).first()[0] or 0
    depths = level_depths(longest)
    edges = written(trie_edges(spellings, depths), "trie-edges")
    ends, spent = None, None
    middle = F.floor((F.length("spelling") - 1) / 2)
    for level, (start, stop) in enumerate(zip(depths, depths[1:])):
        # States without an edit are the words' own paths; they needn't be carried from level to level.
        frontier = spellings.where((F.length("spelling") > start) & (middle < stop)).select(
            "side", "spelling", F.lit(start).alias("place"), node(F.lit(start)).alias("node"), F.lit(False).alias("spent"))
        if spent is not None:
            frontier = frontier.unionByName(spent)
        reached = written(next_states(frontier, edges.where(F.col("level") == level), stop - start), "frontier")
        at_end = reached.where(F.col("label").endswith(END)).select("side", "spelling", "node")
        ends = at_end if ends is None else ends.unionByName(at_end)
        spent = reached.where(~F.col("label").endswith(END)).drop("label").withColumn("spent", F.lit(True))
    if ends is None:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)
    # The node at the end of a path names the word found there.
    found = spellings.select(F.xxhash64("side", "spelling").alias("node"), F.col("spelling").alias("other"))
    pairs = ends.join(found, "node").where(F.levenshtein("spelling", "other", 1) == 1)

    def word(spelling: str) -> Column:
        letters = F.rtrim(F.col(spelling), F.lit(END))
        return F.when(F.col("side") == 0, letters).otherwise(F.reverse(letters))
    return pairs.select(word("spelling").alias("a"), word("other").alias("b")).distinct()


def follow_forms(words: DataFrame, most: int) -> DataFrame:
    """Words with a form and the last word that their forms lead to: (word, root).

    Each step leads to a word at least ``DOMINANCE`` times as frequent, so ``most``, the largest
    count, bounds the number of steps. Each round doubles the steps taken.
    """
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(int(log2(log10(max(most, 10)) + 1)) + 1):
        links = written(links, "form-links")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("last"))
        links = links.join(further, "root", "left").select("word", F.coalesce("last", "root").alias("root"))
    return links


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts with the common form of each: word, form, root, n, n_near and form_n.

    A word is a run of Latin letters with at least ``least_letters`` of them, A-Z taken as a-z, that
    occurs at least ``least_count`` times (n). ``n_near`` counts the words that differ by one letter
    inserted, deleted or replaced. The most frequent of them (the first in code-point order, if
    there are several) is the word's form if it occurs ten times as often, and ``form_n`` is its count.
    ``root`` is the last word that the forms lead to, the word itself if it has none.

    NULL and empty texts have no words, and an empty table gives no rows. Other columns are ignored.
    """
    words = written(count_words(docs, text, least_letters, least_count), "words")
    pairs = near_words(words)
    both = pairs.select("a", "b").union(pairs.select("b", "a")).toDF("word", "near")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    nearest = both.join(counts, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    dominant = -F.col("best.col1") >= DOMINANCE * F.col("n")
    formed = written(words.join(nearest, "word", "left").select(
        "word", F.when(dominant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, -F.col("best.col1")).alias("form_n")), "forms")
    roots = follow_forms(formed, formed.agg(F.max("n")).first()[0] or 0)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Spelling variants of a corpus' words, found on a trie that is walked by joins.

A trie's edges are a table: each node (a beginning of some word) with the letters
that follow it, and for each of them the letters after that.  A frontier of states
(word, letters read, node, edits made) moves down one level at a time by a join with
that table.  A state may once replace, insert or leave out a letter and must match
from then on, so after an edit only states whose next letter follows are kept.
States that end together with a word of the trie after one edit are its neighbours.

Every word is in the trie forwards and backwards, and states start in its middle: an
edit lies in the second half of either the word or its reverse.  So states never
branch near the root, where nodes have many children and all words would meet.
Letters after the first ``DEEPEST`` hang on their node as one edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import materialise

#: Letters: basic Latin and the range from U+00C0 to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"
DEEPEST = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, word`` for each run of letters of each text, A-Z in lower case; null and empty texts have none."""
    runs = documents.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("run"))
    plain = F.octet_length("run") == F.char_length("run")
    return runs.select("id", F.when(plain, F.lower("run")).otherwise(F.translate("run", _UPPER, _LOWER)).alias("word"))


def one_edit_neighbours(words: DataFrame) -> DataFrame:
    """``word, near`` for every two of the distinct ``words(word)`` that differ by one letter replaced, inserted or left out."""
    # The first letter tells the direction.
    both = words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("word"))
    both = materialise(both.withColumn("size", F.char_length("word")), "trie-words")
    # Words of up to three letters start at the root, so that every node after the start is known to end a word or not.
    start = F.least(F.when(F.col("size") <= 4, F.lit(1)).when(F.startswith("word", F.lit(">")), F.expr("1 + (size - 1) div 2")).otherwise(
        F.expr("size - (size - 1) div 2")), F.lit(DEEPEST)).alias("depth")
    starts = both.select("word", "size", start)
    first, longest = starts.agg(F.min("depth"), F.max("size")).first()
    if first is None:
        return words.select("word", F.col("word").alias("near")).where("false")
    inner = F.expr(f"sequence({first}, least(size, {DEEPEST}) - 1)")
    edges = both.where(F.least("size", F.lit(DEEPEST)) > first).select("word", "size", F.explode(inner).alias("depth")).groupBy(
        "depth", F.expr("left(word, depth)").alias("node"), F.expr("substring(word, depth + 1, 1)").alias("letter")).agg(
            F.max(F.expr("size = depth + 1")).alias("ends"), F.array_join(F.collect_set(F.expr("substring(word, depth + 2, 1)")), "").alias("after"))
    edges = materialise(edges.groupBy("depth", "node").agg(F.collect_list(F.struct("letter", "ends", "after")).alias("edges")), "trie", ["depth"])

    # At a node that is entered, a state has read on, inserted the node's letter, or read on and left out the letter after.
    moves = F.expr("""array(
        struct(at + 1 as at, if(edge.letter = next, edits, 1) as edits, true as allowed),
        struct(at as at, 1 as edits, edits = 0 as allowed),
        struct(at + 2 as at, 1 as edits, edits = 0 and edge.letter = next as allowed))""")
    can_go_on = """move.allowed and move.at <= size and (move.edits = 0
        or if(move.at = size, edge.ends, contains(edge.after, substring(word, move.at + 1, 1))))"""
    frontier, met = None, []
    for depth in range(first, min(longest, DEEPEST) + 1):
        fresh = starts.where(F.col("depth") == depth).select(
            "word", "size", F.explode(F.expr("if(size > depth, array(0, 1), array(0))")).alias("edits"), "depth").selectExpr(
                "word", "size", "depth + edits as at", "left(word, depth) as node", "edits", "false as ends")
        frontier = fresh if frontier is None else frontier.unionByName(fresh)
        if depth == DEEPEST:
            break
        frontier = materialise(frontier, "frontier")
        met.append(frontier.where("edits = 1 and at = size and ends").select("word", F.col("node").alias("near")))
        below = edges.where(F.col("depth") == depth).select("node", "edges")
        # A left join, so that a small level of the trie may be broadcast, but never the states; those without an edge end below.
        steps = frontier.where("edits = 0 or at < size").join(below, "node", "left").select(
            "word", "size", "at", "node", "edits", F.expr("substring(word, at + 1, 1)").alias("next"), F.explode_outer("edges").alias("edge"))
        frontier = steps.where("edits = 0 or edge.letter = next").withColumn("move", F.explode(moves)).where(can_go_on).select(
            "word", "size", "move.at", F.concat("node", "edge.letter").alias("node"), "move.edits", "edge.ends")
    if longest >= DEEPEST:
        tails = both.where(F.col("size") >= DEEPEST).selectExpr(f"left(word, {DEEPEST}) as node", f"substring(word, {DEEPEST + 1}) as tail")
        rest = frontier.withColumn("rest", F.expr("substring(word, at + 1)")).join(tails, "node")
        met.append(rest.where("if(edits = 1, tail = rest, levenshtein(tail, rest, 1) = 1)").select(
            "word", F.concat("node", "tail").alias("near")))
    found = met[0]
    for more in met[1:]:
        found = found.unionByName(more)

    def plain(name: str):
        letters = F.expr(f"substring({name}, 2)")
        return F.when(F.startswith(name, F.lit(">")), letters).otherwise(F.reverse(letters)).alias(name)
    return found.select(plain("word"), plain("near")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``forms(word, form)``: the end of each chain of forms, by doubling the steps taken."""
    roots = materialise(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialise(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for each word of ``words(word)``, one row for each occurrence.

    Words have at least ``least_letters`` letters and ``least_count`` occurrences.
    Two are near if one letter replaced, inserted or left out makes them equal.  A
    word's form is its most frequent near word, the first in order of code points
    among equals, if that occurs at least ``times`` as often; ``root`` follows the
    forms to the last.  Nulls are no words; without words there are no rows.
    """
    counted = materialise(words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                          .where(F.col("n") >= least_count), "word-counts")
    near = one_edit_neighbours(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.max("near_n").alias("near_n"),
                                    F.min_by("near", F.struct(-F.col("near_n"), F.col("near"))).alias("near"))
    frequent = F.col("near_n") >= times * F.col("n")
    found = materialise(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("near")).alias("form"),
        F.when(frequent, F.col("near_n")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

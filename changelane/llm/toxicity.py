"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns every word of a clause into a symbol, and insults into a
weight.  Three small transducers, composed into one, then read the symbols in
order: negation and reported speech relabel what stands in their scope, and the
last one notes targets and threats.  So what an insult weighs goes to the
account of the frame it stands in (aimed at somebody, negated, reported or
bare), and a threat counts when it has a target and is neither negated nor
reported.  Every clause counts, also one that repeats another.  A logistic
model turns a text's accounts into a score.

The insult acceptor's stems and weights and the model's coefficients are
learned from labelled texts; the other word lists are given.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.llm.storage import new_folder

# Words that start the other parts of the grammar, in English, German, French and Spanish.
THREATS = frozenset(
    [f"{verb}{ending}" for verb in "kill hurt destroy beat shoot".split() for ending in ("", "s", "ed", "ing")]
    + "beaten shot töten töte tötet verletzen verletze verletzt vernichten vernichte vernichtet".split()
    + "tuer tue tuerai tué frapper frappe frapperai détruire détruis détruirai".split()
    + "matar mato mataré golpear golpeo golpearé destruir destruyo destruiré".split()
)
TARGETS = frozenset("you your he she they them him her du dich ihr euch sie tu toi vous il elle ils tú te usted ustedes él ella ellos".split())
NEGATIONS = frozenset("not no never nobody cannot nicht kein keine nie pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset(
    "say said says write wrote writes call called calls quote quoted claim claimed claims sagen sagt sagte schreibt schrieb nennt nannte "
    "dit disent écrit appelle appelé dice dicen dijo escribe escribió llama llamó".split()
)
CONTRASTS = frozenset("but aber sondern mais pero sino".split())
ROLES = {"threat": THREATS, "target": TARGETS, "negation": NEGATIONS, "report": REPORTS, "contrast": CONTRASTS, "comma": {","}}
CLAUSE_END = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
TOKEN = re.compile(rf"{WORD.pattern}|,")

# Transducers: state -> symbol read -> (next state, symbol written, or "" for the one read).  "*" stands for all
# other symbols; without it they leave the state as it is.  The first state is the one before a clause.
#: Reaches to the end of the clause, or to a contrast or comma after which something else than a list of insults goes on.
NEGATION = {
    "plain": {"negation": ("negated", "")},
    "negated": {"insult": ("negated", "negated"), "threat": ("negated", "word"), "comma": ("comma", ""), "contrast": ("plain", "")},
    "comma": {"insult": ("negated", "negated"), "negation": ("negated", ""), "comma": ("comma", ""), "word": ("item", ""), "*": ("plain", "")},
    "item": {"insult": ("negated", "negated"), "negation": ("negated", ""), "comma": ("comma", ""), "*": ("plain", "")},
}
#: Follows the verb, to the clause's end or to a contrast with a new subject; "..., he said" closes a report of all before it.
REPORT = {
    "own": {"report": ("reported", ""), "comma": ("comma", "")},
    "comma": {"report": ("reported", "close"), "comma": ("comma", ""), "word": ("subject", ""), "target": ("subject", ""), "*": ("own", "")},
    "subject": {"report": ("reported", "close"), "comma": ("comma", ""), "*": ("own", "")},
    "reported": {"insult": ("reported", "reported"), "threat": ("reported", "word"), "contrast": ("contrast", "")},
    "contrast": {"target": ("own", ""), "insult": ("reported", "reported"), "threat": ("reported", "word"), "*": ("reported", "")},
}
#: Ends in a state that says whether the clause has a target, a threat or both.
AIM = {
    "": {"target": ("target", ""), "threat": ("threat", "")},
    "target": {"threat": ("both", "")},
    "threat": {"target": ("both", ""), "close": ("", "")},
    "both": {"close": ("target", "")},
}


def _composed(*transducers: dict[str, dict[str, tuple[str, str]]]) -> dict[tuple[str, ...], dict[str, tuple[tuple[str, ...], str]]]:
    """One transducer that does what the given ones do when each reads what the one before it writes."""
    arcs: dict[tuple[str, ...], dict[str, tuple[tuple[str, ...], str]]] = {}
    for states in product(*transducers):
        arcs[states] = {}
        for symbol in ("word", "insult", *ROLES):
            after, tape = [], symbol
            for transducer, state in zip(transducers, states, strict=True):
                moves = transducer[state]
                state, written = moves.get(tape) or moves.get("*") or (state, "")
                after.append(state)
                tape = written or tape
            arcs[states][symbol] = tuple(after), tape
    return arcs


CLAUSE = _composed(NEGATION, REPORT, AIM)
START = next(iter(CLAUSE))
#: A text's accounts: insult weight per frame, threats, root of its number of words, weight per word, logarithm of the weight.
ACCOUNTS = ("bare", "aimed", "negated", "reported", "threats", "words", "density", "logged")
STEMS = range(4, 13)
#: The most that a text without any insult or threat scores, whatever its length.
UNMATCHED = 0.2
#: Words that a task remembers; it starts anew beyond this number.
REMEMBERED = 100_000
#: Marks of labelled ids are kept in so many numbers of 64 bits, whatever the number of labels.
MARKS = 2**19


@dataclass
class Grammar:
    """Insult stems with weights; a stem that ends in a blank stands for the whole word."""

    stems: dict[str, float]
    weights: list[float] = field(default_factory=lambda: [0.0] * (len(ACCOUNTS) + 1))

    def insult(self, word: str) -> float:
        """The weight of the longest stem that accepts the word's start."""
        whole = f"{word} "
        return next((self.stems[whole[:n]] for n in range(min(len(whole), STEMS[-1]), 2, -1) if whole[:n] in self.stems), 0.0)

    def symbols(self, word: str) -> tuple[tuple[str, ...], float]:
        """What the clause's transducer reads for a word, and the word's weight as an insult."""
        weight = self.insult(word)
        # A contraction is two words: you're, don't.
        core = word.partition("'")[0]
        roles = [role for role, words in ROLES.items() if word in words or core in words or role == "negation" and word.endswith("n't")] + ["insult"] * (weight > 0)
        return tuple(roles or ["word"]), weight

    def accounts(self, text: str, known: Known) -> list[float]:
        if len(known) > REMEMBERED:
            known.clear()
        totals = dict.fromkeys(ACCOUNTS, 0.0)
        n_words = 0
        for clause in CLAUSE_END.split(text.lower()):
            tokens = TOKEN.findall(clause)
            n_words += len(tokens) - tokens.count(",")
            read = [known[token] for token in tokens]
            if not any(weight or symbols[0] == "threat" for symbols, weight in read):
                continue
            state, held = START, {"insult": 0.0, "negated": 0.0, "reported": 0.0}
            for symbols, weight in read:
                for symbol in symbols:
                    state, written = CLAUSE[state][symbol]
                    if written in held:
                        held[written] += weight
                    elif written == "close":
                        held["reported"] += held["insult"]
                        held["insult"] = 0.0
            totals["aimed" if state[-1] in ("target", "both") else "bare"] += held["insult"]
            totals["negated"] += held["negated"]
            totals["reported"] += held["reported"]
            totals["threats"] += state[-1] == "both"
        insults = sum(totals[f] for f in ACCOUNTS[:4])
        totals |= {"words": np.sqrt(n_words), "density": insults / (n_words + 20), "logged": np.log1p(insults)}
        return list(totals.values())

    def score(self, accounts: np.ndarray) -> np.ndarray:
        likely = 1 / (1 + np.exp(-np.clip(accounts @ self.weights[1:] + self.weights[0], -30, 30)))
        return np.where(accounts[:, :5].any(axis=1), likely, np.minimum(likely, UNMATCHED))


class Known(dict[str, tuple[tuple[str, ...], float]]):
    """What a grammar says of each word, looked up when a task first meets it."""

    def __init__(self, grammar: Grammar):
        self.grammar = grammar

    def __missing__(self, word: str) -> tuple[tuple[str, ...], float]:
        self[word] = self.grammar.symbols(word)
        return self[word]


def _accounts(text: Column, grammar: Grammar) -> Column:
    @F.arrow_udf("array<double>")
    def account(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Known(grammar)
        for texts in batches:
            yield pa.array([grammar.accounts(t.as_py() or "", known) for t in texts], pa.list_(pa.float64()))

    return account(text)


def _distinct_words(text: Column) -> Column:
    @F.arrow_udf("array<string>")
    def words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([list(set(WORD.findall((t.as_py() or "").lower()))) for t in texts], pa.list_(pa.string()))

    return words(text)


def _stem_counts(labelled: DataFrame) -> DataFrame:
    """(stem, bad0, n0, bad1, n1): how many texts of each half have a word with that start, toxic ones and all.

    The empty stem counts every word.
    """
    count = lambda name, of: [F.sum(F.when(F.col("half") == h, of).otherwise(0)).alias(f"{name}{h}") for h in (0, 1)]
    words = labelled.select("half", "toxic", F.explode(_distinct_words(F.col("text"))).alias("word")).groupBy("word")
    counts = words.agg(*count("bad", F.col("toxic")), *count("n", F.lit(1)))
    whole = F.concat("word", F.lit(" "))
    lengths = F.sequence(F.lit(STEMS[0]), F.least(F.length(whole), F.lit(STEMS[-1])))
    starts = F.when(F.length(whole) >= STEMS[0], F.transform(lengths, lambda k: F.substr(whole, F.lit(1), k)))
    starts = F.concat(F.array(F.lit("")), F.coalesce(starts, F.array().cast("array<string>")))
    sums = [F.sum(c).alias(c) for c in ("bad0", "n0", "bad1", "n1")]
    return counts.select(F.explode(starts).alias("stem"), "bad0", "n0", "bad1", "n1").groupBy("stem").agg(*sums)


def _choose_stems(counts: DataFrame, halves: tuple[int, ...], totals: dict[int, tuple[int, int]], max_stems: int) -> dict[str, float]:
    """Stems that are surely more frequent in toxic texts; the weight is a lower bound of their log odds.

    ``totals`` says how often words occur in each half's toxic texts and in all of them.
    """
    all_bad, everything = (sum(totals.get(h, (0, 0))[i] for h in halves) for i in (0, 1))
    if not 0 < all_bad < everything:
        return {}
    bad, n = (sum((F.col(f"{name}{h}") for h in halves), F.lit(0)) for name in ("bad", "n"))
    good = n - bad
    odds = F.log((bad + 0.5) / all_bad) - F.log((good + 0.5) / (everything - all_bad))
    bound = odds - 1.5 * F.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))
    clear = counts.where((bad >= 3) & (F.col("stem") != "")).select("stem", bound.alias("bound")).where("bound >= 0.7")
    return {r.stem: r.bound for r in clear.orderBy(F.desc("bound"), "stem").limit(max_stems).collect()}


def _marked(docs: DataFrame, known: DataFrame) -> DataFrame:
    """All ``docs`` whose id is in ``known`` and few others, so that other texts need not be shuffled."""
    spread = F.xxhash64(F.lit("mark"), "doc_id")
    number = F.pmod(spread, F.lit(MARKS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(spread, 32), F.lit(64)).cast("int"))
    marks = known.groupBy(number.alias("number")).agg(F.bit_or(bit).alias("marks"))
    numbered = docs.withColumns({"number": number, "bit": bit})
    return numbered.join(F.broadcast(marks), "number").where(F.col("marks").bitwiseAND(F.col("bit")) != 0).select(docs.columns)


def _fit_weights(seen: DataFrame, texts: int) -> list[float]:
    """Logistic regression of ``toxic`` on the accounts ``x``, the intercept first and not penalised."""
    # A penalty of 1 in all, on accounts scaled by the deviation of all texts; Spark scales by that of a sample.
    penalty = (texts - 1) / texts**2
    model = LogisticRegression(labelCol="toxic", regParam=penalty, tol=1e-10).fit(seen.select("toxic", array_to_vector("x").alias("features")))
    return [model.intercept, *model.coefficients.toArray().tolist()]


def fit(docs: DataFrame, labels: DataFrame, *, max_stems: int = 5_000) -> Grammar:
    """Learn a grammar from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    All labelled texts count; they are stored once, as they are read three times.
    At most ``max_stems`` stems are kept.  Rows with a null id or label are left
    out.  The coefficients are learned from each half of the texts with the stems
    of the other half.  Without texts of both kinds no stems are known.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).alias("half")
    folder = new_folder(spark, "labelled-texts")
    # Merged at any size, as a table of all labels may be too large to send to every task.
    texts = _marked(docs.select("doc_id", "text"), known).join(known.hint("merge"), "doc_id")
    texts.select("toxic", "text", half).write.parquet(folder)
    labelled = spark.read.parquet(folder)
    counts = _stem_counts(labelled).where("bad0 + bad1 >= 3").checkpoint()
    totals = {h: (r[f"bad{h}"], r[f"n{h}"]) for r in counts.where("stem = ''").collect() for h in (0, 1)}
    grammar = Grammar(_choose_stems(counts, (0, 1), totals, max_stems))
    kinds = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(kinds) == 2:
        taught = {own: Grammar(_choose_stems(counts, (other,), totals, max_stems)) for own, other in ((0, 1), (1, 0))}
        halves = [labelled.where(f"half = {own}").select("toxic", _accounts(F.col("text"), g).alias("x")) for own, g in taught.items()]
        grammar.weights = _fit_weights(halves[0].unionByName(halves[1]).checkpoint(), sum(kinds.values()))
    return grammar


def score(text: Column, grammar: Grammar) -> Column:
    """How likely each text is toxic, from 0 to 1; a null text scores like an empty one."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Known(grammar)
        for texts in batches:
            accounts = [grammar.accounts(t.as_py() or "", known) for t in texts]
            yield pa.array(grammar.score(np.array(accounts).reshape(-1, len(ACCOUNTS))))

    return scored(text)

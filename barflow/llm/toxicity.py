"""Toxicity scores from a learned lexicon, misspellings included, and the words around each hit.

The lexicon and the weights are learned from labelled texts. Hits close to each other count more. A hit in quotation
marks counts apart if the words around the quotation report it, as in: they wrote "...". Marks alone change nothing.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from barflow.llm.fuzzy_lexicon import FuzzyLexicon
from barflow.session import cut_lineage

# A word, and what follows if only one digit or symbol parts it from more letters, as in "id1ot". Apostrophes are ordinary.
WORD = re.compile(r"([^\W\d_]++)(?=((?:[^\w\s'’]|[\d_])[^\W\d_]++)?)")
NO_LETTERS = r"[^\p{L}]+"
QUOTED = re.compile(r"\"[^\"\n]+\"|“[^”\n]+”|„[^“”\n]+[“”]|«[^»\n]+»|»[^«\n]+«")

# Words on either side of a hit, or of a quotation, that belong to its context.
WINDOW = 8

# Words that present a quotation as somebody's words, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says saying wrote writes written called calls calling shouted shouts yelled told tells replied asked quoted quotes quote"
    " reported reports according posted slur insult word"
    " sagte sagt schrieb schreibt nannte nennt rief beschimpfte zitiert zitat laut meldete antwortete wort beleidigung"
    " dit disait écrit écrivit écrivait appelé appela traité cria crié cite citation selon rapporte répondit mot insulte injure"
    " dijo dice decía escribió escribe llamó llamaron gritó cita según informó respondió palabra insulto".split()
)
# Words that address the reader. Next to a quotation they make it the writer's own, as in: I call you "...".
ADDRESS = frozenset("you your you're u du dich dir dein deine euch tu te toi ton ta vous votre usted tú ti".split())

# A term is in at least so many toxic texts, at least this much above chance, and seldom in others.
MIN_TEXTS = 5
MIN_DEVIATIONS = 6.0
MIN_TOXIC_SHARE = 0.7

FEATURES = ("own", "misspelled", "quoted", "near", "density")


def is_reported(text: str, start: int, end: int) -> bool:
    """Whether the words of the line around a quotation present it as somebody's words, without addressing the reader."""
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 200) : start].rpartition("\n")[2])[-WINDOW:]
    after = re.findall(r"[^\W\d_]+", text[end : end + 200].partition("\n")[0])[:WINDOW]
    around = {*before, *after}
    return not REPORTING.isdisjoint(around) and ADDRESS.isdisjoint(around)


def context_features(text: str, lexicon: FuzzyLexicon, weights: dict[str, float]) -> dict[str, float]:
    """Weights of a text's hits: exact and misspelled ones in the writer's words, and those in reported quotations.

    ``near`` adds the writer's hits that have another within the window, and ``density`` is hits for each word.
    """
    result = dict.fromkeys(FEATURES, 0.0)
    lowered = text.lower()
    words = WORD.findall(lowered)
    if not any(lexicon.find(word) or rest and lexicon.find(word + rest) for word, rest in set(words)):
        return result
    quotations = [found.span() for found in QUOTED.finditer(lowered) if is_reported(lowered, *found.span())]
    quotation, last, end = 0, None, 0
    for place, found in enumerate(WORD.finditer(lowered)):
        if found.start() < end:
            continue
        hit = lexicon.find(found[1])
        if found[2] and (not hit or hit[1]) and (joined := lexicon.find(found[1] + found[2])):
            hit, end = joined, found.end(2)
        if not hit:
            continue
        while quotation < len(quotations) and quotations[quotation][1] <= found.start():
            quotation += 1
        weight = weights[hit[0]] / (1 + hit[1])
        if quotation < len(quotations) and quotations[quotation][0] <= found.start():
            result["quoted"] += weight
            continue
        result["misspelled" if hit[1] else "own"] += weight
        if last is not None and place - last <= WINDOW:
            result["near"] += weight
        result["density"] += 1 / len(words)
        last = place
    return {name: math.log1p(value) for name, value in result.items()}


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with the weight of each term, and the weight of each feature."""

    terms: dict[str, float]
    coefficients: tuple[float, ...] = (0.0,) * len(FEATURES)
    intercept: float = 0.0
    known: frozenset[str] = frozenset()

    def lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(list(self.terms), swaps=True, known=self.known)

    def features(self, text: Column) -> Column:
        """The features of each text as a struct; all are 0 for a null or empty text."""
        model, lexicons = self, []

        @F.arrow_udf(", ".join(f"{name} double" for name in FEATURES))
        def compute(texts: pa.Array) -> pa.Array:
            if not lexicons:
                lexicons.append(model.lexicon())
            rows = [context_features(text.as_py() or "", lexicons[0], model.terms) for text in texts]
            return pa.array(rows, pa.struct([(name, pa.float64()) for name in FEATURES]))

        return compute(text)

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic."""
        weighted = F.transform(F.array(self.features(text)), lambda found: sum(
            (found[name] * weight for name, weight in zip(FEATURES, self.coefficients)), F.lit(self.intercept)
        ))[0]
        return 1 / (1 + F.exp(-weighted))


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Words that are far more common in toxic texts, with the logarithm of how much.

    Copies of a text count once, as toxic if any of them is labelled so.
    """
    texts = labelled.filter("text is not null").groupBy("text").agg(F.max("toxic").alias("toxic"))
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), NO_LETTERS))).alias("word"))
    toxic_texts, all_texts = texts.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic_texts or toxic_texts == all_texts:
        return {}
    chance = toxic_texts / all_texts
    counts = words.filter("word != ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    expected = F.col("texts") * chance
    deviations = (F.col("toxic") - expected) / F.sqrt(expected)
    odds = F.log((F.col("toxic") + 0.5) / (F.col("texts") - F.col("toxic") + 0.5)) - math.log(chance / (1 - chance))
    chosen = counts.filter(
        (F.col("toxic") >= MIN_TEXTS) & (deviations >= MIN_DEVIATIONS) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("texts"))
    )
    return {row["word"]: row["weight"] for row in chosen.select("word", odds.alias("weight")).orderBy("word").collect()}


def learn_known_words(labelled: DataFrame, terms: dict[str, float]) -> frozenset[str]:
    """Words one edit from a term that aren't mostly in toxic texts, so they are no misspellings of it."""
    model, lexicons = ToxicityModel(terms), []

    @F.arrow_udf("boolean")
    def is_near(words: pa.Array) -> pa.Array:
        if not lexicons:
            lexicons.append(model.lexicon())
        return pa.array([bool((lexicons[0].find(word.as_py()) or ("", 0))[1]) for word in words], pa.bool_())

    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), NO_LETTERS))).alias("word"))
    counts = words.groupBy("word").agg(F.avg("toxic").alias("toxic_share"))
    known = counts.filter(F.col("toxic_share") < MIN_TOXIC_SHARE).filter(is_near("word"))
    return frozenset(row["word"] for row in known.select("word").collect())


def with_misspelled_copies(features: DataFrame) -> DataFrame:
    """``features``, and each row again as if all its terms were misspelled, since labelled texts may hold few that are."""
    misspelled = {
        "own": F.lit(0.0),
        "misspelled": F.log1p(F.expm1("own") / 2 + F.expm1("misspelled")),
        "near": F.log1p(F.expm1("near") / 2),
    }
    return features.unionByName(features.withColumns(misspelled))


def train(labelled: DataFrame, max_texts: int = 20_000) -> ToxicityModel:
    """Fit a model to ``text`` and ``toxic`` (0 or 1; rows without a label are left out).

    It is fitted to a sample of about ``max_texts`` rows, chosen by a hash of the text. Without rows of both labels, every text gets the same score.
    """
    labelled = labelled.filter("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = labelled.count()
    if rows > max_texts:
        labelled = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_texts / rows))
    sample = cut_lineage(labelled)
    toxic, total = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < total:
        return ToxicityModel({}, intercept=math.log((toxic + 0.5) / (total - toxic + 0.5)))
    terms = learn_terms(sample)
    model = ToxicityModel(terms, known=learn_known_words(sample, terms))
    features = sample.select("toxic", model.features(F.col("text")).alias("found")).select("toxic", "found.*")
    vectors = cut_lineage(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_misspelled_copies(features)))
    fitted = LogisticRegression(labelCol="toxic", regParam=0.001, maxIter=50).fit(vectors)
    return ToxicityModel(model.terms, tuple(fitted.coefficients.toArray().tolist()), fitted.intercept, model.known)


def train_on_labels(documents: DataFrame, labels: DataFrame, max_texts: int = 20_000) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as ``toxic`` or not.

    Only as many labels are joined as the model is fitted to, so they are broadcast and the documents aren't shuffled.
    """
    labels = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic is not null")
    share = min(1.0, max_texts / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    return train(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), max_texts)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a ``toxicity`` from 0 to 1. Null and empty texts get the score of a text without hits."""
    return documents.withColumn("toxicity", model.score(F.col("text")))

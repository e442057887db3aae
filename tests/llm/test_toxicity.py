import random

import pytest
from pyspark.sql import functions as F

from barflow.llm.fuzzy_lexicon import FuzzyLexicon
from barflow.llm.toxicity import ToxicityModel, context_features, score_documents, train_on_labels

# Invented words stand for insults.
INSULTS = ["blorgo", "zaffik", "grumtol"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_lexicon_finds_the_nearest_term_within_the_edits(max_edits):
    noise = random.Random(8)
    word = lambda: "".join(noise.choices("abc", k=noise.randint(1, 8)))
    terms = sorted({word() for _ in range(30)})
    lexicon = FuzzyLexicon(terms, max_edits, exact_below=4)
    for tried in [*terms, *(word() for _ in range(800)), ""]:
        near = [(distance(tried, t), t) for t in terms if tried == t or len(t) >= 4 and distance(tried, t) <= max_edits]
        assert lexicon.find(tried) == (min(near)[::-1] if near else None)


def test_lexicon_counts_swapped_neighbours_as_one_edit():
    noise = random.Random(9)
    word = lambda: "".join(noise.choices("abcd", k=noise.randint(1, 7)))
    terms = sorted({word() for _ in range(25)})
    lexicon = FuzzyLexicon(terms, swaps=True, known=frozenset(["abcd", *terms[:3]]))
    swapped = lambda a: {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    for tried in [*terms, *(word() for _ in range(800)), *(near for t in terms for near in swapped(t))]:
        near = [(min(distance(tried, t), 1 if tried in swapped(t) and tried != t else 9), t) for t in terms]
        near = [(edits, t) for edits, t in near if not edits or edits == 1 and len(t) >= 4 and tried != "abcd"]
        assert lexicon.find(tried) == (min(near)[::-1] if near else None)


def test_quotations_and_neighbours_count_apart():
    weights = dict.fromkeys(INSULTS, 3.0)
    found = lambda text: context_features(text, FuzzyLexicon(INSULTS), weights)
    own, quoted, wrong = found("You BLORGO there"), found("They wrote “you blorgo” to me"), found("you blorggo there")
    assert own["own"] > 0 == own["quoted"] and quoted["quoted"] > 0 == quoted["own"] and wrong["misspelled"] > 0 == wrong["own"]
    assert found("blorgo zaffik")["near"] > 0 == found("blorgo " + "a " * 20 + "zaffik")["near"]
    assert not any(found("nothing here").values())


@pytest.mark.parametrize(
    ("text", "is_quoted"),
    [
        ('They wrote "you blorgo" to me', True),
        ('A man shouted «blorgo» at the guard.', True),
        ('„Blorgo“, schrieb er gestern', True),
        ('Look at this "blorgo" over there', False),
        ('"blorgo"', False),
        ('I have called you "blorgo" before', False),
        ('He said so.\n"blorgo"', False),
    ],
)
def test_only_reported_quotations_are_no_abuse(text, is_quoted):
    """Made-up sentences: marks alone must not hide an insult."""
    found = context_features(text, FuzzyLexicon(INSULTS), dict.fromkeys(INSULTS, 3.0))
    assert (found["quoted"] > 0) == is_quoted == (found["own"] == 0)


def test_quoted_reported_and_plain_abuse_get_different_scores(spark, tables):
    documents, labels = tables
    model = train_on_labels(documents, labels, max_texts=900)
    texts = ["you are a blorgo and a zaffik", 'you are a "blorgo" and a "zaffik"', 'the court heard that he wrote "blorgo and zaffik" twice', "nothing here"]
    rows = score_documents(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string"), model).orderBy("id").collect()
    plain, marked, reported, clean = (r.toxicity for r in rows)
    assert marked == plain > 0.5 > reported >= clean


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts: those with an invented insult are labelled toxic."""
    noise = random.Random(6)
    words = ["".join(noise.choices("aeioustrn", k=6)) for _ in range(300)]
    rows = []
    for doc_id in range(900):
        text = noise.choices(words, k=30)
        toxic = int(doc_id % 8 == 0)
        if toxic:
            text[5], text[9] = noise.choice(INSULTS), noise.choice(INSULTS)
        rows.append((doc_id, " ".join(text), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic")


def test_held_out_texts_are_told_apart(tables):
    documents, labels = tables
    model = train_on_labels(documents, labels.filter("doc_id % 3 != 0"), max_texts=500)
    assert set(INSULTS) <= set(model.terms)
    scored = score_documents(documents.join(labels, "doc_id").filter("doc_id % 3 = 0"), model)
    right = scored.filter((F.col("toxicity") >= 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 0.98 * scored.count()


def test_held_out_texts_with_misspelled_insults_are_toxic(tables):
    """The insults of each text are made-up words, spelled with digits, symbols or swapped letters."""
    documents, labels = tables
    short = F.replace("text", F.lit("blorgo"), F.lit("skum"))
    model = train_on_labels(documents.withColumn("text", short), labels.filter("doc_id % 3 != 0"))
    text, turn = F.col("text"), (F.floor(F.col("doc_id") / 3) % 3 + 1).cast("int")
    misspelled = {"blorgo": "sk1m ksum sk*um", "zaffik": "z4ffik zafifk zaf-fik", "grumtol": "gr*mtol grmutol grumt0l"}
    for term, spellings in misspelled.items():
        text = F.replace(text, F.lit(term), F.element_at(F.array(*map(F.lit, spellings.split())), turn))
    held_out = documents.join(labels, "doc_id").filter("doc_id % 3 = 0").withColumn("text", text)
    scored = score_documents(held_out, model)
    assert scored.filter("toxic = 1").count() > 30
    assert scored.filter((F.col("toxicity") >= 0.5) != (F.col("toxic") == 1)).count() == 0


def test_words_of_clean_texts_are_no_misspellings(spark):
    rows = [(i, "skum here" if i % 4 == 0 else "skim there", int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labelled = table.withColumn("text", F.concat_ws(" ", "text", F.col("doc_id").cast("string")))
    assert "skim" in train_on_labels(labelled.drop("toxic"), labelled.drop("text")).known


def test_missing_labels_null_texts_and_clashing_names(spark, tables):
    documents, labels = tables
    for chosen in (labels.limit(0), labels.filter("toxic = 0")):
        scores = {r.toxicity for r in score_documents(documents, train_on_labels(documents, chosen)).limit(50).collect()}
        assert len(scores) == 1 and 0 < scores.pop() < 1
    rows = spark.createDataFrame([(None, 5), ("", 5), ("blorgo", 5), ("blorgo", 5)], "text string, toxicity int")
    model = ToxicityModel({"blorgo": 4.0}, (2.0, 1.0, 0.0, 1.0, 1.0), -2.0)
    found = [r.toxicity for r in score_documents(rows, model).collect()]
    assert found[0] == found[1] < 0.5 < found[2] == found[3]
    assert score_documents(rows.limit(0), model).count() == 0

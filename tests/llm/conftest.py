import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd_documents():
    """Made-up documents with near and exact copies, shared lines, nulls, odd white space and one very long text."""
    noise = random.Random(3)
    words = ["".join(noise.choice("abcdefghijklmnopqrstuvwxyzéß") for _ in range(noise.randint(2, 9))) for _ in range(400)]
    passage = " ".join(words[:12]).capitalize()
    texts = [None, "", " ", "\n\n", "one", "One ", "A b", "a b c", "a  b\tc", "x" * 50, passage + "\n" * 3]
    for number in range(90):
        lines = [" ".join(noise.choices(words, k=noise.randint(1, 25))) for _ in range(noise.randint(1, 6))]
        lines += [passage if number % 3 else f" \t{passage.upper()}\r"] * (number % 4 > 0)
        noise.shuffle(lines)
        texts.append("\n".join(lines))
    texts += [texts[20], texts[20] + " ", texts[20] + " more", texts[21], None, " ".join(noise.choices(words, k=60_000))]
    sources = [None, "a", "b", "B", "é"]
    return [(number * 7 - 20, text, "en", sources[number % 13 % 5], None) for number, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, odd_documents):
    return spark.createDataFrame(odd_documents, SCHEMA).repartition(5)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

import numpy as np
from pyspark.sql import functions as F

from innsight.llm import language_id
from tests.llm.helpers import by_id, documents, with_clashing_columns

SENTENCES = {
    "en": "the guests were shown to their rooms and then they went for a walk through the old town with friends",
    "de": "die gäste wurden auf ihre zimmer gebracht und danach gingen sie mit freunden durch die schöne altstadt",
    "ru": "гости прошли в свои номера а потом они гуляли по старому городу вместе с друзьями и детьми",
}


def text(language, i):
    words = SENTENCES[language].split()
    return " ".join(words[(i * 7 + k * (1 + i % 5)) % len(words)] for k in range(8 + i % 9))


def predict(docs, model):
    return by_id(docs.select("doc_id", language_id.language_of(F.col("text"), model).alias("found")))


def test_held_out_accuracy(spark):
    languages = [list(SENTENCES)[i % 3] for i in range(300)]
    docs = documents(spark, [text(lang, i) for i, lang in enumerate(languages)], lang=languages)
    docs = with_clashing_columns(docs, "_rank", "_lang", "grams")
    model = language_id.train_language_model(docs.filter("doc_id % 4 != 0"), landmarks=8)
    found = predict(docs, model)
    assert np.mean([found[i].found.lang == languages[i] for i in range(0, 300, 4)]) > 0.95
    odd = predict(documents(spark, [None, "", " 12 ½² _!", "1" * 200 + "the guests were shown to their rooms"]), model)
    assert [odd[i].found.lang for i in range(4)] == ["und", "und", "und", "en"]


def test_without_training_texts(spark):
    docs = documents(spark, ["some text", None], lang=[None, "en"])
    model = language_id.train_language_model(docs)
    assert [r.found.lang for r in predict(docs, model).values()] == ["und", "und"]

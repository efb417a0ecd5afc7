"""The corpus pipeline: every stage takes effect, and clean documents stay."""

import random

import corpus_pipeline
from campaignwatch.llm import language, mixing, quality, queries
from campaignwatch.sources.tables import read_table
from tests.conftest import data_dir


def test_stages(spark):
    root = data_dir("sf0.01")
    docs = read_table(spark, root, "documents")
    kept = docs
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root).checkpoint()
        assert kept.schema.names == docs.columns
        left[name] = kept.count()
    assert 950 <= left["language"] <= 1000
    assert 700 <= left["near copies"] < left["language"]
    assert 0.9 * left["near copies"] <= left["benchmark"] < left["near copies"]
    out = corpus_pipeline.run(spark, root)
    assert out.columns == [*docs.columns, "shard"]
    assert out.count() == left["mix"]


def test_odd_tables_pass_all_stages(spark):
    assert corpus_pipeline.run(spark, data_dir("odd")).count() > 500


def test_the_mix_takes_whole_documents(spark):
    docs = spark.createDataFrame([(i, "a", "word " * 100) for i in range(5)], "doc_id long, source string, text string")
    for share, count in ((0.64, 3), (0.32, 2), (0.96, 5)):
        out = mixing.mix_documents(docs, share=share).collect()
        assert [r.text for r in out] == ["word " * 100] * count


# Made up for the test: four "languages" of invented words with typical endings.
def sentence(rng, ends, n):
    return " ".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice(ends) for _ in range(n))


def test_language_switches_within_a_text(spark):
    rng = random.Random(5)
    ends = {"aa": ["tion", "ing", "ness"], "bb": ["keit", "ung", "lich"]}
    rows = [(i, sentence(rng, ends[lang], 40), lang) for i in range(200) for lang in [rng.choice(["aa", "bb"])]]
    tagger = language.fit_tagger(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [sentence(rng, ends["aa"], 30) + " " + sentence(rng, ends["bb"], 10), sentence(rng, ends["bb"], 300), "", None, "12 + 3", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.p for r in docs.select("doc_id", language.predict_language(docs, tagger).alias("p")).collect()}
    assert [got[i].lang for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert 0.65 < got[0].score < 0.85 and got[1].score > 0.95 and got[3].score == 0
    assert got[5].lang in ends
    none = language.fit_tagger(spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string"))
    assert none is None and docs.select(language.predict_language(docs, none).alias("p")).first().p.lang == "und"


def test_a_mixture_of_known_languages_is_kept(spark):
    rng = random.Random(6)
    ends = {"aa": ["tion", "ing", "ness"], "bb": ["keit", "ung", "lich"], "cc": ["eaux", "ille", "ois"]}
    rows = [(i, sentence(rng, ends[lang], 40), lang) for i in range(300) for lang in [rng.choice(list(ends))]]
    tagger = language.fit_tagger(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = " ".join(sentence(rng, ends[lang], n) for lang, n in (("aa", 40), ("bb", 35), ("cc", 25)))
    texts = [mixed, sentence(rng, ["ing"], 2), sentence(rng, ["zych", "owska"], 100), "слово " * 50, "12 + 3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert docs.select(language.predict_language(docs, tagger)["score"]).first()[0] < 0.5
    assert sorted(r.doc_id for r in language.in_known_language(docs, tagger).collect()) == [0, 1]


def test_every_letter_of_a_text_without_spaces_counts(spark):
    rng = random.Random(7)
    ends = {"aa": ["tion", "ing", "ness"], "bb": ["keit", "ung", "lich"]}
    rows = [(i, sentence(rng, ends[lang], 40), lang) for i in range(200) for lang in [rng.choice(["aa", "bb"])]]
    tagger = language.fit_tagger(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    text = (sentence(rng, ends["aa"], 10) + sentence(rng, ends["bb"], 60)).replace(" ", "")
    assert "".join(language.words_in(text)) == text
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert docs.select(language.predict_language(docs, tagger)["lang"]).first()[0] == "bb"


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    lang = {r.doc_id: r.lang for r in read_table(spark, root, "documents").collect()}
    held = [r for r in queries.document_languages(spark, root).collect() if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) > 0.99 * len(held)
    marks = {r.doc_id: r.quality for r in read_table(spark, root, "labels").collect()}
    held = [r for r in queries.document_quality(spark, root).collect() if r.held_out and r.doc_id in marks]
    assert sum(r.predicted == marks[r.doc_id] for r in held) > 0.98 * len(held)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (2, "")], "doc_id long, text string")
    model = quality.fit_trees(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert [r.s for r in docs.select(quality.quality_score(docs, model).alias("s")).collect()] == [0.5] * 3

"""Every stage of the corpus pipeline on odd rows."""

import corpus_pipeline

LANGS = {"en": "the cat and the dog went to the house with the old man ", "de": "der hund und die katze gehen mit dem alten mann ins haus "}


def test_stages_take_odd_rows(spark):
    rows = [(i, f"{LANGS[lang] * 3} word{i} other{i * 7} third{i * 13}", lang, f"s{i % 3}", 9) for i in range(24) for lang in [("en", "de")[i % 2]]]
    rows += [rows[0], (30, None, "en", "s1", None), (31, "", None, None, 0), (32, "12 34", "de", "s1", 5), (33, LANGS["en"] * 2000, None, None, 1)]
    # The extra columns have names that the stages' own tables use.
    names = ["_id", "lang_pred", "copies", "_lines", "times", "known_id", "component_id"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame([(*r, *names) for r in rows], schema)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, "").collect()
        assert kept, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept[0].__fields__ == docs.columns and all(r._id == "_id" and r.times == "times" for r in kept), name
        assert stage(spark, docs.limit(0), "").count() == 0, name

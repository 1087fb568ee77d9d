import collections

from tessera.llm.boilerplate import remove_boilerplate
from tessera.llm.mixing import mix_documents

SCHEMA = "doc_id long, text string, lang string, source string, line string, document int"


def by_hand(rows, least_sites):
    sites, first = collections.defaultdict(set), {}
    for i, text, _, source, *_ in rows:
        for line in (text or "").split("\n"):
            if line.strip():
                sites[line.strip()].add(source)
                first[line.strip()] = min(i, first.get(line.strip(), i))
    gone = lambda i, line: len(sites[line.strip()]) >= least_sites and first[line.strip()] != i
    return sorted((i, text if text is None else "\n".join(x for x in text.split("\n") if not x.strip() or not gone(i, x)))
                  for i, text, *_ in rows)


def test_only_lines_on_many_sites_go_and_one_copy_stays(spark):
    rows = [(i, f"own {i}\nshared by all \n\non {i % 7} sites\nrefrain {i % 9 // 3}", "en", f"s{i % 9}", "x", 1) for i in range(60)]
    rows += [(100, None, None, None, None, None), (101, "", "en", None, None, None), (102, "shared by all\r", "en", "s1", "", 0),
             (103, "long " * 50_000, "en", "s1", "", 0)]
    for least in (2, 4, 9):
        out = remove_boilerplate(spark.createDataFrame(rows, SCHEMA), least_sites=least)
        assert out.columns == ["doc_id", "text", "lang", "source", "line", "document"]
        assert sorted((r.doc_id, r.text) for r in out.collect()) == by_hand(rows, least)


def test_boilerplate_of_an_empty_table_and_without_ids(spark):
    docs = spark.createDataFrame([(None, "a\nb", None, None, None, None)] * 3, SCHEMA)
    assert [r.text for r in remove_boilerplate(docs).collect()] == ["a\nb"] * 3
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_mix_meets_given_shares(spark):
    rows = [(i, f"word {i} of ten words that make up this text", "en" if i % 4 else "de", "big" if i % 10 else "small", "", 0)
            for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_documents(docs, targets={"source": {"big": 0.5, "small": 0.5}, "language": {"en": 0.6, "de": 0.4}}).collect()
    tokens = collections.Counter()
    for r in mixed:
        tokens[r.source] += r.mix.weight * r.mix.tokens
        tokens[r.lang] += r.mix.weight * r.mix.tokens
    assert abs(tokens["big"] / (tokens["big"] + tokens["small"]) - 0.5) < 0.03
    assert abs(tokens["en"] / (tokens["en"] + tokens["de"]) - 0.6) < 0.03


def test_mix_keeps_odd_rows(spark):
    rows = [(None, None, None, None, None, None), (1, "", "en", "s", "", 0), (2, "word", None, None, "", 0), (2, "word", None, None, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert mix_documents(docs).count() == 4
    assert mix_documents(docs.limit(0)).count() == 0

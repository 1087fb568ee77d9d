"""All credentials and addresses here are made up for the tests."""

import base64
import gzip
from urllib.parse import quote

from pyspark.sql import functions as F

from tessera.llm.secrets import find_secrets, scan_documents
from tessera.llm.urls import LONGEST_WORD, Segmenter, judge_urls, parts_of_urls

PLAIN = "token=abcdef123456"


def test_open_secrets():
    text = f"é {PLAIN} AKIA{'Q' * 16} AKIA12 Secret: 'short' {'0af' * 8} PASSWD = \"longer-one\""
    base, spans = find_secrets(text)
    assert [text[a:b] for a, b, _ in base] == [PLAIN, "AKIA" + "Q" * 16, "0af" * 8, 'PASSWD = "longer-one']
    assert set(base) <= set(spans)
    assert find_secrets("\u017fecret=abcdefgh to\u212aen=abcdefgh")[0] == []


def test_nested_layers_map_to_the_original():
    packed = base64.b64encode(gzip.compress(PLAIN.encode())).decode()
    twice = base64.b64encode(f"see {base64.b64encode(PLAIN.encode()).decode()} there".encode()).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in PLAIN)
    for hidden in (packed, twice, escaped, quote(quote(PLAIN)), "".join(f"%{b:02X}" for b in PLAIN.encode())):
        text = f"before {hidden} after"
        base, spans = find_secrets(text)
        assert base == []
        assert [kind for _, _, kind in spans] == ["assign"]
        start, end, _ = spans[0]
        assert text[start:end].strip("=") == hidden.strip("=")


def test_repeated_encoded_secrets_are_all_found():
    hidden = base64.b64encode(PLAIN.encode()).decode()
    text = f"one {hidden} two {hidden} %41 three {quote(hidden)}"
    spans = find_secrets(text)[1]
    assert {text[a:b].strip("=") for a, b, _ in spans} >= {hidden.strip("=")}
    assert {a for a, _, _ in spans} == {i for i in range(len(text)) if text.startswith(hidden.strip("="), i)}


def test_encoded_secrets_in_paths_and_over_lines():
    hidden = base64.b64encode(PLAIN.encode()).decode()
    for path in ("cb/", "a/b-c/", "login_to/", "v1/abc/", "q-"):
        text = f"https://x.org/{path}{hidden} there"
        assert hidden in {text[a:b] for a, b, _ in find_secrets(text)[1]}
    numbers = " ".join(str(i * i) for i in range(60))
    for data in (gzip.compress(f"{numbers} {PLAIN}".encode()), f"{numbers[:40]} {PLAIN} {numbers}".encode()):
        encoded = base64.b64encode(data).decode()
        for width in (64, 76):
            lines = "\n".join(encoded[i:i + width] for i in range(0, len(encoded), width))
            text = f"key: {lines}\nThe end"
            a, b, _ = max(find_secrets(text)[1], key=lambda span: span[1] - span[0])
            assert text[a:b] in lines and "\n" in text[a:b]


def test_scan_keeps_every_row(spark):
    docs = spark.createDataFrame([(1, PLAIN, "a"), (1, PLAIN, "a"), (None, None, None), (2, "", ""), (3, "%zz %41" * 20000, "")],
                                 "doc_id long, text string, id string")
    rows = scan_documents(docs).collect()
    assert sorted(r.n_assign for r in rows) == [0, 0, 0, 1, 1]
    assert scan_documents(docs.limit(0)).count() == 0


def test_segmentation():
    cut = Segmenter({"red": 50, "river": 40, "shop": 30, "s": 5})
    assert cut.split("redrivershop") == ["red", "river", "shop"]
    assert cut.split("") == []


def test_rules_and_classifier(spark):
    urls = ["https://www.EXAMPLE.com/en/a?x", "http://blog.example.com/en/", "http://example.com/de/", "http://example.com", "x://a.net/es/1#f",
            "http://a.net/fr/", "http://badexample.com/en/", None, "no scheme", "http://a.org/es/1", "http://b.org/de/1", "http://net/es", ""]
    pages = spark.createDataFrame([(i, u, "red river") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages, pages.select("host")).collect()}
    assert [got[i].rule for i in range(len(urls))] == ["www.example.com/en/", "example.com/en/", "com/", None, "net/es/", "net/fr/", "com/"] + [None] * 6
    assert (got[0].host, got[0].path, got[3].path, got[7].host, got[8].path) == ("www.example.com", "/en/a", "", "", "")
    assert [got[i].verdict for i in (0, 1, 2, 4, 9, 10)] == ["allow", "block", "allow", "block", "block", "allow"]
    assert judge_urls(pages.limit(0), pages.select("host").limit(0)).count() == 0


def test_parts_of_urls_hold_every_word_within_them(spark):
    long = "ab" * 50_000
    urls = ["https://Blue-Sky7.org/New/ÉTÉ?q=hidden", f"http://x.net/{long}", "no address", None, ""]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.word for r in parts_of_urls(F.col("url"), pages).collect()}
    runs = ["blue", "sky", "org", "new", "été", "x", "net", long[:60]]
    assert found == {run[i:j] for run in runs for i in range(len(run)) for j in range(i + 1, min(len(run), i + LONGEST_WORD) + 1)}

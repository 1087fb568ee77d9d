import re
import unicodedata
from collections import Counter

import pytest

from tessera.plans.words import DOCUMENT_WORD_COUNT_SQL, document_word_count
from tests.compare import assert_same_bag


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    assert_same_bag(document_word_count(spark, f"{data_root}/{folder}"), DOCUMENT_WORD_COUNT_SQL, f"{data_root}/{folder}")


def test_words_of_any_script(spark, tmp_path):
    texts = ["don't DON't x1_x1", "ΟΔΟΣ οδος. İstanbul", "é é É", "٤٥ ½ ² Ⅳ 日本語", "", None, "!!!", "don't DON't x1_x1", "\U00010400 a" + " a" * 50_000]
    spark.createDataFrame([(t,) for t in texts], "text string").write.parquet(f"{tmp_path}/documents.parquet")
    total, within = Counter(), Counter()
    for text in filter(None, texts):
        kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
        words = [word.lower() for word in re.split(" +", kept) if word]
        total.update(words)
        within.update(set(words))
    assert {tuple(r) for r in document_word_count(spark, str(tmp_path)).collect()} == {(w, n, within[w]) for w, n in total.items()}

import random
from collections import Counter

import corpus_pipeline
from dwell.llm.bpe import encoder, read_ranks

FOOTER = "Read our terms before you write to us"


def test_which_documents_and_tokens_come_out(spark, scratch):
    # Made-up texts: ten of sixty words for each of twelve sources, all with the same last line.
    draw, own = random.Random(8), {}
    sources = [f"s{k:02}" for k in range(12)]
    for i in range(120):
        own[i] = " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(60))
    rows = [(i, f"{text}\n{FOOTER}", "en", sources[i % 12], 0) for i, text in own.items()]
    rows += [
        (200, own[0].rsplit(" ", 1)[0] + " changed", "en", "s03", 0),
        (201, own[1], "en", "s03", 0),
        (202, "too short", "en", "s04", 0),
        (203, "over and over the same words " * 20, "en", "s05", 0),
        (204, None, None, None, None),
        (205, "", "en", "s05", 0),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    found = corpus_pipeline.run(spark, scratch).collect()

    taken = Counter(r.doc_id for r in found)
    assert taken.keys() <= own.keys()
    footers = set()
    for r in found:
        text = bytes(r.decoded).decode()
        assert r.ids == encoder(read_ranks()).encode(text).tolist()
        first, _, rest = text.partition("\n")
        assert first == own[r.doc_id] and rest in ("", FOOTER)
        footers |= {r.doc_id} if rest else set()
    assert len(footers) <= 1
    # Sources weigh 1, 2 and 3 in turn, and share as many words as there are.
    by_source = Counter(r.source for r in found)
    assert all(abs(by_source[s] - 5 * (k % 3 + 1)) <= 1 for k, s in enumerate(sources))

import os

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    replace_random_words,
    generate_sentence,
    words,
)
from tests.support import create_df


def test_pipeline_applies_all_cleaning_stages(spark, tmp_path):
    footer = generate_sentence(60, -1)
    question = generate_sentence(15, -2)
    original_words = words(200, 100)
    clean_texts = {
        doc_id: f"{generate_sentence(30, doc_id + 10)}\n{generate_sentence(30, doc_id + 50)}"
        for doc_id in range(12)
    }
    clean_texts[20] = " ".join(original_words) + "."
    raw_texts = {doc_id: f"{clean_texts[doc_id]}\n{footer}" for doc_id in range(10)} | {
        10: clean_texts[10],
        11: f"Home | Shop | Contact\n{clean_texts[11]}",
        12: footer,
        13: " | ".join(words(40, 101)),
        14: None,
        20: clean_texts[20],
        21: clean_texts[20],
        22: replace_random_words(original_words, 2, 1) + ".",
        30: f"{generate_sentence(40, 102)} {question}",
    }
    rows = [
        (doc_id, text, "xx", None, len(text or ""))
        for doc_id, text in raw_texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    create_df(spark, schema, *rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = create_df(spark, "item_id long, text string", (1, question))
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_by_id(result_df, "token_ids", "n_chars", "lang", "round_trips") == {
        doc_id: (tokenizer.encode(text).ids, len(text), "xx", True)
        for doc_id, text in clean_texts.items()
    }

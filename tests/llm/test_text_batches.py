"""Python workers get whole texts in small batches, which bounds their memory."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.llm import jaccard_join, packing
from tillroll.scratch import BATCH_TEXTS


def in_small_batches(make):
    """The function that ``make`` returns, failing on a batch of too many texts."""

    def made(*args):
        run = make(*args)

        def checked(batches):
            def each():
                for batch in batches:
                    assert batch.num_rows <= 1_000, f"{batch.num_rows} texts at a time"
                    yield batch

            return run(each())

        return checked

    return made


def test_texts_come_in_small_batches(spark, monkeypatch):
    assert BATCH_TEXTS == 1_000
    # Made-up texts, each with words of its own, in one partition.
    documents = spark.range(0, 2_500, 1, 1).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *(F.concat(F.lit(c), "id") for c in "abcdef")).alias("text"))
    for module, name in ((jaccard_join, "_identify"), (jaccard_join, "_index"), (packing, "_pieces")):
        monkeypatch.setattr(module, name, in_small_batches(getattr(module, name)))
    assert jaccard_join.keep_one_of_similar(documents).count() == 2_500
    assert packing.pack_documents(documents).count() == 2_500

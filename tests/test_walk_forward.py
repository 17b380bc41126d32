"""Evaluation on each quarter's mail by models of earlier mail."""

from pyspark.sql import functions as F

from inboxlens.plans.common import survivors
from inboxlens.plans.walk_forward import walk_forward_evaluation


def test_later_mail_never_changes_an_earlier_quarter(spark, sf0001, tmp_path):
    mail = spark.read.parquet(f"{sf0001}/mail_corpus.parquet")
    rows = walk_forward_evaluation(spark, sf0001).orderBy("quarter_start").collect()
    assert rows[0].train_rows == 0 and rows[0].accuracy is None and rows[-1].accuracy > 0.5
    labeled = survivors(mail).where("label is not null").count()
    assert sum(r.test_rows for r in rows) == labeled
    assert [r.train_rows for r in rows] == [sum(e.test_rows for e in rows[:k]) for k in range(len(rows))]

    # The same corpus with other labels in its last quarters.
    cut = rows[2].quarter_start
    late = F.col("received_at") >= F.lit(cut)
    changed = mail.withColumn("label", F.when(late, 1 - F.col("label")).otherwise(F.col("label")))
    changed.write.parquet(f"{tmp_path}/mail_corpus.parquet")
    spark.read.parquet(f"{sf0001}/stop_words.parquet").write.parquet(f"{tmp_path}/stop_words.parquet")
    again = walk_forward_evaluation(spark, str(tmp_path)).orderBy("quarter_start").collect()
    assert again[:2] == rows[:2] and again[2] != rows[2]

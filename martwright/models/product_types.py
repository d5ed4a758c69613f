"""Product type classification from product names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.ledger import Ledger
from martwright.operators.joins import lookup_join, skew_aware_join
from martwright.storage.scratch import spilled

_SMOOTHING = 0.1
# Extra vocabulary reserved for unseen words, which keeps smoothing from favoring rare types.
_UNSEEN_VOCAB_SIZE = 1 << 16


def infer_product_types(spark: SparkSession, source: str) -> DataFrame:
    """Predict a type for each unlabeled product using naive Bayes over the words in its name.

    Labeled products whose id ends in 0 or 5 are held out of training and also predicted, so accuracy
    can be measured. The model is a table of counts by word and type, so it scales to any number of
    either. Only types that share a word with the name are candidates, and names with no known words
    fall back to the most common type.
    """
    role_sql = "case when listed_type is null then 'untyped' when right(product_id, 1) in ('0', '5') then 'held_out' end"
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    named_df = Ledger(spark, source).products().filter("product_name is not null")
    products_df = spilled(
        named_df.select(
            "product_id",
            F.expr(role_sql).alias("role"),
            "listed_type",
            words.alias("words"),
        )
    )
    train_df = products_df.filter("role is null")
    inference_df = products_df.filter("role is not null")

    train_df = train_df.selectExpr("listed_type as proposal", "words")
    type_counts_df = spilled(
        train_df.groupBy("proposal").agg(
            F.expr("count(*) as names"), F.expr("sum(size(words)) as uses")
        )
    )
    word_counts_df = spilled(
        train_df.selectExpr("proposal", "explode(words) as word")
        .groupBy("proposal", "word")
        .count()
    )
    vocab_size = word_counts_df.select("word").distinct().count() + _UNSEEN_VOCAB_SIZE
    log_probs_df = lookup_join(
        word_counts_df, type_counts_df, ["proposal"], "inner"
    ).selectExpr(
        "word",
        "proposal",
        "ln(names) as prior",
        f"ln({_SMOOTHING}D / (uses + {_SMOOTHING * vocab_size}D)) as per_word",
        f"ln(1 + count / {_SMOOTHING}D) as gain",
    )
    inference_words_df = inference_df.selectExpr(
        "product_id", "size(words) as size", "explode(words) as word"
    )
    predictions_df = (
        skew_aware_join([inference_words_df, log_probs_df], ["word"], "inner")
        .groupBy("product_id", "proposal")
        .agg(F.expr("round(min(prior + size * per_word) + sum(gain), 9) as score"))
        .groupBy("product_id")
        .agg(F.expr("min_by(proposal, (-score, proposal)) as proposal"))
    )
    most_common_type = type_counts_df.selectExpr(
        "min_by(proposal, (-names, proposal))"
    ).scalar()
    return inference_df.join(predictions_df, "product_id", "left").select(
        "product_id",
        "role",
        "listed_type",
        F.coalesce("proposal", most_common_type).alias("predicted_type"),
    )

"""Table readers and settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from journeylens.llm.labels import Fold, binary_labels
from journeylens.llm.mixing import Curriculum, round_robin_schedules
from journeylens.llm.subword_classifier import SubwordClassifier
from journeylens.llm.tokenizing import Vocabulary
from journeylens.llm.url_filter import UrlRule

QUALITY_HOLDOUT = Fold(4, 2)
TOXICITY_HOLDOUT = Fold(3, 1)
MIN_SCORE = 0.7

SEQUENCE_LENGTH = 1024
SEPARATOR_ID = 2

SHARD_SEQUENCE_LENGTH = 2048
END_OF_TEXT_ID = 50256

# Source weights at the start, middle and end of training, with means of 5, 2 and 1.
# The mix shifts from high-weight sources toward low-weight ones as training progresses.
SCHEDULES = ((6.0, 5.0, 4.0), (1.5, 2.5, 1.5), (0.5, 0.5, 2.5))

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, holdout: Fold
) -> DataFrame:
    return binary_labels(
        read_table(spark, data_dir, "labels").filter(~holdout.holds()), label_column
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    labels = load_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    return SubwordClassifier.train(read_table(spark, data_dir, "documents"), labels)


def build_curriculum() -> Curriculum:
    return Curriculum(round_robin_schedules(SCHEDULES), budget_share=1.0, max_epochs=3)


def vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the byte-level vocabulary as defined in its file, with a separator token after each document."""
    return Vocabulary.load(spark, SEPARATOR_ID, special_tokens_as_text=False)

"""Train supervised models on a DataFrame and score its rows.

Rows with identical features and label are aggregated into one weighted example before training, so the optimiser
iterates over the distinct examples instead of the full table. Held-out rows are excluded from every training step.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.models.bayes import predict_naive_bayes
from firmlake.operators.skew import balanced_join
from firmlake.scratch import save, scratch_path

# Number of hash buckets. Feature hashing fixes the size of a linear model without dropping any tokens.
_N_FEATURES = 1 << 15
_REG_PARAM = 1e-4
_MAX_ITERATIONS = 40


@dataclass(frozen=True)
class FeatureSpec:
    """Named feature expressions for a model.

    In ``categories``, null is treated as its own category. ``numbers`` must never be null, and should be rounded
    so that training rows can still be deduplicated. ``word_lists`` are arrays of strings.
    """

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)
    word_lists: Mapping[str, Column] = field(default_factory=dict)

    def columns(self) -> dict[str, Column]:
        """Return all feature expressions, keyed by name."""
        return {**self.categories, **self.numbers, **self.word_lists}

    def tokens(self) -> Column:
        """Build distinct tokens from the named feature columns: every word, and every category as e.g. 'form=2062'."""
        category_tokens = [
            F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
            for name in self.categories
        ]
        return F.array_distinct(F.concat(F.array(*category_tokens), *self.word_lists))


class Learner:
    """Trains a model to predict ``label_col``. Results include ``passthrough_cols``, the label and ``held_out``."""

    def __init__(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        label_col: str,
        features: FeatureSpec,
    ):
        self._label = label_col
        self._inputs = features
        self._shown = [*passthrough_cols, label_col, "held_out"]
        prepared_df = df.withColumns({**features.columns(), "held_out": is_held_out()})
        self._rows = save(prepared_df.select(*self._shown, *features.columns()))

    def predict_class(self, output_col: str, classes: Sequence[str]) -> DataFrame:
        """Predict the label with logistic regression. Labels must come from the small, fixed set of ``classes``."""
        if not self._rows.n_rows:
            return self._result(self._rows.frame, output_col, F.col(self._label))
        scoring_df, train_df = self._featurise()
        class_names = F.lit(list(classes))
        model = _fit_classifier(
            train_df.withColumn(
                "label", F.array_position(class_names, F.col(self._label)) - 1
            )
        )
        return self._result(
            model.transform(scoring_df),
            output_col,
            class_names[F.col("prediction").cast("int")],
        )

    def predict_label(self, output_col: str) -> DataFrame:
        """Predict a label of any cardinality with naive Bayes. Numeric features are ignored."""
        if not self._rows.n_rows:
            return self._result(self._rows.frame, output_col, F.col(self._label))
        tokens = self._inputs.tokens()
        scoring_df = self._rows.frame.withColumns(
            {"tokens": tokens, "item": F.unhex(F.md5(F.to_json(tokens)))}
        )
        items = save(scoring_df.select("item", "tokens").dropDuplicates(["item"]))
        predictions = predict_naive_bayes(
            self._cases().withColumnRenamed(self._label, "label"), items
        )
        return self._result(
            balanced_join(scoring_df, predictions, "item"), output_col, F.col("label")
        )

    def predict_probability(self, output_col: str) -> DataFrame:
        """Predict the probability that a boolean label is true."""
        if not self._rows.n_rows:
            return self._result(self._rows.frame, output_col, F.lit(0.0))
        scoring_df, train_df = self._featurise()
        model = _fit_classifier(
            train_df.withColumn("label", F.col(self._label).cast("int"))
        )
        return self._result(
            model.transform(scoring_df), output_col, vector_to_array("probability")[1]
        )

    def predict_number(self, output_col: str) -> DataFrame:
        """Predict a numeric label with least-squares linear regression."""
        if not self._rows.n_rows:
            return self._result(self._rows.frame, output_col, F.lit(0.0))
        scoring_df, train_df = self._featurise()
        regression = LinearRegression(
            labelCol=self._label,
            weightCol="weight",
            regParam=_REG_PARAM,
            standardization=False,
            tol=1e-4,
        )
        return self._result(
            regression.fit(train_df).transform(scoring_df),
            output_col,
            F.col("prediction"),
        )

    def _cases(self) -> DataFrame:
        """Return the distinct training examples with their ``tokens`` and ``weight``."""
        examples = self._rows.frame.where(~F.col("held_out")).dropna(subset=self._label)
        weighted = save(
            examples.groupBy(*self._inputs.columns(), self._label).agg(
                F.count("*").alias("weight")
            )
        )
        if not weighted.n_rows:
            raise ValueError(
                f"No row outside the held-out ones has a {self._label} to learn from"
            )
        return weighted.frame.withColumn("tokens", self._inputs.tokens())

    def _featurise(self) -> tuple[DataFrame, DataFrame]:
        """Return the full dataset and the training examples, each with a ``features`` vector column."""
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="token_flags",
            numFeatures=_N_FEATURES,
            binary=True,
        )
        assembler = VectorAssembler(
            inputCols=["token_flags", *self._inputs.numbers], outputCol="features"
        )
        vectorizer = PipelineModel([hashing_tf, assembler])
        scoring_df = self._rows.frame.withColumn("tokens", self._inputs.tokens())
        return vectorizer.transform(scoring_df), vectorizer.transform(self._cases())

    def _result(self, df: DataFrame, output_col: str, prediction: Column) -> DataFrame:
        return df.select(*self._shown, prediction.alias(output_col))


def is_held_out() -> Column:
    """Return whether a row is in the holdout set for evaluation: about 20% of rows, chosen by the key's last digit."""
    return F.coalesce(F.right("cnpj", F.lit(1)).isin("0", "5"), F.lit(False))


def log2_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale: 0, 1, 2 to 3, 4 to 7 and so on."""
    return F.ceil(F.log2(count + 1))


def _fit_classifier(train_df: DataFrame) -> LogisticRegressionModel:
    # Without standardisation, regularisation shrinks the coefficients of rare tokens most, which prevents overfitting.
    model = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    ).fit(train_df)
    if model.numClasses > 2:
        return model
    # A freshly fitted binary model references the session through its summary, and Spark 4.1 cannot serialise a
    # session with observed metrics for the executors. Saving and reloading the model drops the summary.
    path = scratch_path(train_df.sparkSession, "model")
    model.save(path)
    return LogisticRegressionModel.load(path)

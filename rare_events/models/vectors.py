"""Build the design matrix as a vector column for use with any `pyspark.ml` estimator."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from rare_events.frames import quoted
from rare_events.functions.levels import format_level
from rare_events.models.encoding import Encoding
from rare_events.operators.preprocess import standard_score


def assemble_feature_vectors(
    df: DataFrame, encoding: Encoding, keep_cols: Sequence[str], scaled: bool
) -> DataFrame:
    """Return `keep_cols` and a sparse `features` vector in the encoding's slot order."""
    columns, stages, input_cols = {}, [], []
    for name, (mean, std) in encoding.scales.items():
        value = col(quoted(name))
        mean = lit(mean)
        std = lit(std)
        imputed = standard_score(value, mean, std) if scaled else coalesce(value, mean)
        input_cols.append(f"_number{len(input_cols)}")
        columns[input_cols[-1]] = imputed
    for name, levels in encoding.levels.items():
        text_col, index_col, onehot_col = (
            f"_{step}{len(input_cols)}" for step in ("text", "index", "hot")
        )
        level_expr = format_level(col(quoted(name)), df.schema[name].dataType)
        # Add a prefix because MLlib rejects empty labels.
        columns[text_col] = concat(lit("="), level_expr)
        labels = [f"={level}" for level in levels]
        # Unseen levels get the last index, which the encoder drops, leaving all zeros.
        stages.append(
            StringIndexerModel.from_labels(
                labels, text_col, index_col, handleInvalid="keep"
            )
        )
        stages.append(OneHotEncoder(inputCol=index_col, outputCol=onehot_col))
        input_cols.append(onehot_col)
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    input_df = df.withColumns(columns)
    return (
        Pipeline(stages=stages)
        .fit(input_df)
        .transform(input_df)
        .select(*keep_cols, "features")
    )

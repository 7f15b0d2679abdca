"""Declared schemas and the column groups the jobs work on."""

from pyspark.sql import types as T

# Typed labelled impression, as the training reader declares it.
IMPRESSION_SCHEMA = T.StructType(
    [
        T.StructField("impid", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("appOrSite", T.StringType()),
        T.StructField("bidfloor", T.DoubleType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("media", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("size", T.ArrayType(T.LongType())),
        T.StructField("interests", T.StringType()),
        T.StructField("label", T.BooleanType()),
    ]
)

# Unlabelled impression as a text file gives it: every column is a string.
SCORING_TEXT_COLUMNS = [f.name for f in IMPRESSION_SCHEMA.fields if f.name != "label"]
SCORING_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SCORING_TEXT_COLUMNS])

# Unlabelled impression after casting the text to the declared types.
SCORING_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name == "size" else f.dataType)
        for f in IMPRESSION_SCHEMA.fields
        if f.name != "label"
    ]
)

# Columns the click model never uses.
UNUSED_COLUMNS = ("network", "user", "impid", "city", "type")

# Category columns of the model, in feature-vector order.
CATEGORY_COLUMNS = ("appOrSite", "exchange", "media", "os", "publisher", "size", "period", "interests")

# Category columns of the index export, in the order their dictionaries are fitted.
EXPORT_COLUMNS = ("appOrSite", "exchange", "label", "media", "os", "publisher", "size", "period", "type", "interests")

# Column order of the prediction file.
PREDICTION_COLUMNS = ("appOrSite", "bidfloor", "exchange", "interests", "media", "os", "publisher", "size", "period")

# Marker that replaces missing category values before indexing.
MISSING_CATEGORY = "NA"

# Column holding the class weight of a training row.
WEIGHT_COLUMN = "classWeightCol"

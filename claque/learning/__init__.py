"""Models of account behaviour, trained with Spark MLlib."""

"""cadenza: a PySpark engine for music-catalogue extracts.

It loads album, artist, track and audio-feature extracts, cleans them into a
Parquet lake, loads clustered warehouse tables, builds staging views, a wide
track fact table and a popularity dimension, and answers catalogue questions
on top of them. Everything runs as Spark DataFrame plans.
"""

__version__ = "0.1.0"

"""polarity: a Spark-native sentiment and text classification engine.

The package cleans and stems text, builds TF-IDF and n-gram features, trains
class-balanced softmax models on a stratified split, and scores documents and
request streams with class probabilities and word-level explanations.  All
heavy work runs as DataFrame jobs (joins, aggregations, windows, Structured
Streaming); Python inside tasks is limited to small, Arrow-batched helpers.

Layout:
    sources    readers and writers: corpus tables, TSV files, request logs,
               published and saved models
    functions  column expressions: text cleaning, the Porter stemmer, labels,
               softmax over arrays, request body validation
    operators  DataFrame-in, DataFrame-out building blocks: vocabularies,
               features, training, scoring, explanations, reports
    plans      end-to-end jobs taking (spark, data_dir)
    streaming  Structured Streaming jobs over the request log
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

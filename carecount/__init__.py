"""carecount: Spark jobs for monthly counts of medical visits.

``carecount.plans`` holds one job of (spark, tables_dir) per report, load,
feature, model and scoring step; ``carecount.operators`` holds the
DataFrame-to-DataFrame operators they compose; ``carecount.streaming`` keeps
totals, scores and loads current as files arrive.
"""

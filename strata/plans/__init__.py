"""Query plans: each public function maps input DataFrames (or a data folder) to a
result DataFrame.  Functions named ``*_from_dir(spark, data_dir)`` load the landed
tables themselves."""

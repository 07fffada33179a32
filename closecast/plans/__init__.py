"""Jobs and reports. Each takes a SparkSession and an input folder and returns a DataFrame.

Jobs that write tables also accept an output folder, which defaults to shared scratch space.
"""

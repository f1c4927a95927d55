"""Jobs composed from sources, functions and operators.

Each job takes a SparkSession and the folder of landing tables and returns a
DataFrame; jobs that publish tables also store them under the lake root.
"""

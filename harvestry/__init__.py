"""Crop and soil analytics on Spark.

The package refines field samples and device readings through bronze, silver
and gold layers, profiles every layer, precomputes the farmer dashboard and
builds advisory prompts, all as lazy DataFrame transformations that Spark
plans and distributes.
"""

__version__ = "0.1.0"

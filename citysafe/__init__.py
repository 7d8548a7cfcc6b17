"""citysafe: area safety scoring from located police complaints, on Spark.

Raw complaint records are placed at the nearest ZIP centroid of their own
borough, recoded through a weighted offence taxonomy, and turned into a
0-100 safety score per ZIP from min-max normalised, severity-weighted
incident counts. Around that core sit count summaries, boundary-ring
handling, GeoJSON export, quantile map classes, data-quality audits and
streaming variants. Every operator is a lazy DataFrame -> DataFrame
function; jobs that write files live in ``citysafe.plans.jobs``.
"""

__version__ = "0.1.0"

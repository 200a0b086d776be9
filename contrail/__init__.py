"""Flight punctuality analytics on Spark.

Raw on-time records are cleaned and enriched with airport geography, then
summarised for a dashboard (traffic, delays, cancellations, routes, carriers,
trends) and used to train and evaluate delay models with Spark ML.  Every
operator is a lazy DataFrame transformation; nothing collects fact rows.
"""

__version__ = "0.1.0"

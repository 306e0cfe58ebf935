"""DataFrame-to-DataFrame operators, usable with `df.transform`.

Each module groups the operators of one concern: profiling, validation,
segments and rates, stays, guests, the change log, the partner feed,
approximate summaries, outlier trimming and the risk model.
"""

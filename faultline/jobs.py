"""Names of the runnable jobs, for the command line: every public function
of the job modules that takes ``(spark, data_dir)``."""

from __future__ import annotations

from faultline.plans import analysis, batch_run, case_jobs, conformed_jobs, dashboard, incremental, insight_jobs, stream_jobs

_MODULES = [analysis, batch_run, case_jobs, conformed_jobs, dashboard, incremental, insight_jobs, stream_jobs]


def _collect() -> dict:
    jobs = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (name.startswith("_") or code is None or getattr(fn, "__module__", "") != module.__name__
                    or code.co_varnames[:2] != ("spark", "data_dir")):
                continue
            jobs[name] = fn
    return jobs


JOBS = _collect()

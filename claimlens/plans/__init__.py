"""Stage orchestration and the runnable jobs built from the operators."""

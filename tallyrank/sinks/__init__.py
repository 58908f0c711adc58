"""Outputs: scored boards, text folders and tables rewritten by partition or by window."""

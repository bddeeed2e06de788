"""Feed loads: staging, the fact and sales marts, their target tables and table maintenance."""

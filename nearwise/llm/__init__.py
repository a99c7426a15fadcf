"""Text corpus preparation for language model training: scoring, deduplication and packing."""

from nearwise.llm.bpe import Vocabulary, bpe_decode, bpe_encode
from nearwise.llm.exact import exact_duplicates
from nearwise.llm.fingerprints import fingerprint_documents
from nearwise.llm.licenses import scan_licenses
from nearwise.llm.lines import dedup_lines
from nearwise.llm.minhash import drop_near_duplicates, near_duplicates
from nearwise.llm.packing import pack_pieces, tokenize_pieces
from nearwise.llm.passages import dedup_passages
from nearwise.llm.quality import fit_quality, keep_good, score_quality
from nearwise.llm.toxicity import fit_toxicity, score_toxicity

__all__ = [
    "Vocabulary",
    "bpe_decode",
    "bpe_encode",
    "dedup_lines",
    "dedup_passages",
    "drop_near_duplicates",
    "exact_duplicates",
    "fingerprint_documents",
    "fit_quality",
    "fit_toxicity",
    "keep_good",
    "near_duplicates",
    "pack_pieces",
    "scan_licenses",
    "score_quality",
    "score_toxicity",
    "tokenize_pieces",
]
